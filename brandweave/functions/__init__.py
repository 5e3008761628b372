"""Column expressions for brand text, product keys, dates and ID lists, plus string similarity metrics."""
