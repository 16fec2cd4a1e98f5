"""Reading and writing the retail world's tables."""
