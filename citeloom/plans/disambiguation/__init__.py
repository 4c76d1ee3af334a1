"""Author name disambiguation."""
