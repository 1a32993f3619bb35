"""Machine learning models trained on the activity log."""
