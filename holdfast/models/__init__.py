"""MLlib models trained on the feature table, and their persisted state."""
