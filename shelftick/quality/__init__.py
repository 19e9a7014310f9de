"""Data quality validation rules, reporting and monitoring."""
