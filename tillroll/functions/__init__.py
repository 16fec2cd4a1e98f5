"""Column expressions: money, text, hashing, calendar."""
