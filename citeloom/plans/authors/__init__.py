"""Author jobs: one row per paper and author for each source, and record linkage across sources."""
