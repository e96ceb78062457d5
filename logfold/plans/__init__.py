"""View definitions: the fields, column names and default values for each log type."""
