"""Column expressions for string parsing, UTC dates, distances and text normalisation."""
