"""Reading and writing: Parquet tables, headered CSV folders and the run store."""
