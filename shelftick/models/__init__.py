"""Spark ML models for category classification, price prediction and company peer clustering."""
