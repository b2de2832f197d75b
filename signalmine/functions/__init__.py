"""Column functions: the model's formulas, and helpers for text and arrays."""
