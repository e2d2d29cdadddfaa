"""DataFrame-to-DataFrame operators of the passenger-flow model."""
