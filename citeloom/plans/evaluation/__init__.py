"""Paper lists for training and evaluating document models, enriched with library and catalog data."""
