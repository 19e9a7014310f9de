"""Storage layer: table definitions, the warehouse and scratch space."""
