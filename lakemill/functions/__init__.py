"""Column expressions (number words, masking, currency text, strict date parsing) and
vectorised pandas UDFs for SQL users."""
