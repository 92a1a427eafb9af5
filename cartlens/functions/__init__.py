"""Column expressions. Column arguments accept either a column name or a `Column`."""
