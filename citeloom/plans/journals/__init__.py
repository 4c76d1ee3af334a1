"""Subject profiles of journals."""
