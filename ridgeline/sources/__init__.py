"""Reading and writing: Parquet tables, CSV exports (as lines or files), staged
intermediate tables, the model state store and prediction files."""
