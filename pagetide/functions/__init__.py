"""Column expressions for timestamps, JSON payloads and row sizes."""
