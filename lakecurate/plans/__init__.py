"""End-to-end batch jobs assembled from the operators and sources."""
