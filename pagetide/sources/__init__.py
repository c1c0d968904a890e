"""Data sources: Parquet directories, captured event streams and Kafka topics."""
