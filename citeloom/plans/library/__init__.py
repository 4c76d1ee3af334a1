"""Jobs for the library dataset: nested paper records with authors, citations and persistent ids."""
