"""Read extracts and publish Parquet tables in atomic batches."""
