"""Marketplace listings: the current catalogue, its summaries and estimates over its history."""
