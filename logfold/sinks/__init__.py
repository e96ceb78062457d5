"""Writers for stored views, search documents and tables that are committed batch by batch."""
