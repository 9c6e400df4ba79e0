"""DataFrame-to-DataFrame operators and fitted models."""
