"""DataFrame-to-DataFrame operators of the fleet analytics."""
