"""Column functions: row-level expressions with no shuffles or side effects."""
