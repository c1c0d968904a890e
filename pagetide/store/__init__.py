"""Storage layer: keyed tables backed by append-only Parquet or a Cassandra keyspace."""
