"""Results that are updated incrementally from streams or named batches."""
