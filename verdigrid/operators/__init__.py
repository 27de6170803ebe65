"""DataFrame transformations that neither read input tables nor write output."""
