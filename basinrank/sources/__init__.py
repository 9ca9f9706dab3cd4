"""Table schema definitions and file readers and writers."""
