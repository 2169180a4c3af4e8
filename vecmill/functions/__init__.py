"""Column expressions for text, vectors and JSON, plus executor-side Arrow helpers."""
