"""Column expressions of the domain: validity, date differences, text matching and labels."""
