"""Reading registry extracts and storing results: Parquet, workbooks, JDBC and table sinks."""
