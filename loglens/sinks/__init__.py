"""Writers: text and Parquet files, catalog tables and JDBC databases."""
