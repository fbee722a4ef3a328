"""Reading inputs (Parquet tables, raw CSV files, dropped CSV text lines) and writing CSV
and Parquet outputs."""
