"""Column expressions for line parsing and formatting, text normalization and rank ordering."""
