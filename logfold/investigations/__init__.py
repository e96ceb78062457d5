"""IP address investigations: cross-log correlation, graph analysis and traffic anomalies."""
