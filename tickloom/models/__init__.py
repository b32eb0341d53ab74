"""Statistical models fitted to the accumulated window aggregates."""
