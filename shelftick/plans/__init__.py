"""Batch jobs that load, validate, summarise and maintain the warehouse."""
