"""Reports and feature tables over a sales mart."""
