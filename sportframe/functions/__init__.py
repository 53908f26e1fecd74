"""Column expressions: flags, null-safe arithmetic, code books, score and key parsing."""
