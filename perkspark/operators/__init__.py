"""DataFrame-to-DataFrame operators of the benefits pipeline."""
