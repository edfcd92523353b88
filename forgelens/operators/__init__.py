"""DataFrame-to-DataFrame operators over the stored tables."""
