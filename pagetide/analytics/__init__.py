"""Batch analyses of domains, creators and data quality, written as DataFrame transformations."""
