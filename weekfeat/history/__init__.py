"""Storage for the quality report history, and per-feed trend analysis."""
