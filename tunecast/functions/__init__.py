"""Column-to-Column functions: name normalisation, feature rules, array summaries."""
