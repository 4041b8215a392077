"""Reading and writing: text lines, delimited layouts, Parquet tables and scratch space."""
