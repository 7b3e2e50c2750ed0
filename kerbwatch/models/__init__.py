"""MLlib models trained on the ping log."""
