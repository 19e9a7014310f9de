"""Input feeds and parsers that convert API responses into typed rows."""
