"""DataFrame-to-DataFrame operators for skewed keys."""
