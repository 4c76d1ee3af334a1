"""Jobs for paper vectors: topic embeddings, model comparison, similarity search and classification."""
