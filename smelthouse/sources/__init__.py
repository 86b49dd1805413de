"""Data ingestion: declared schemas, Parquet extracts, delimited files and feeds."""
