"""Read input tables and files, and write stages, results and exports."""
