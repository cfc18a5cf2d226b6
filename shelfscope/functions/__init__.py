"""Column expressions: tokenizers, header fields and sparse-vector arithmetic."""
