"""Column expressions for text, numbers, timestamps and loosely typed JSON."""
