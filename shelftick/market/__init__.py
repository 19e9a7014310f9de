"""Stock quotes, price bars and company reference data."""
