"""Build, store, backfill and read the three hourly reports."""
