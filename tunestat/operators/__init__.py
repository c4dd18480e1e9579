"""DataFrame-to-DataFrame operators of the listening analytics."""
