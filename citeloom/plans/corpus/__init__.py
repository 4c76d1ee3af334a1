"""Corpora extracted from the catalog by venue, author, subject or topical collection."""
