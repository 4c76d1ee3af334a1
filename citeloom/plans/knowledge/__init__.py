"""Convert the knowledge base dump and extract countries, organisations and venues."""
