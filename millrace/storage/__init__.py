"""Storage layer: Parquet tables in the Spark catalog and scratch space on shared storage."""
