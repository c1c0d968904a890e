"""Machine learning models trained on page-creation events."""
