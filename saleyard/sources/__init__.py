"""Schema definitions, readers for tables and raw files, and atomic writers."""
