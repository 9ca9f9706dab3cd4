"""General-purpose, skew-tolerant DataFrame operators. None sends an arbitrarily large group to a single task."""
