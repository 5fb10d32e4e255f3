"""Column expressions: lenient parsing, exact money arithmetic, dates and text."""
