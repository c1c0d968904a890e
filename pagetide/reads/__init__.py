"""Single-request and bulk queries against the serving tables."""
