"""Data I/O: input schemas, Parquet tables, POS databases and spreadsheet files."""
