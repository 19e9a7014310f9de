"""Price trends over time and price comparisons across similar offers."""
