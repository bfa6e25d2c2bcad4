"""DataFrame-to-DataFrame steps of the curation pipeline and the reports built on it."""
