"""Exact Jaccard similarity join on word shingles, based on partitioning the shingle universe.

`segments` applies the pigeonhole principle, `screening` filters out sets that cannot match any other, `probing`
generates and verifies candidate pairs for the remaining sets, and `join` orchestrates these steps.
"""
