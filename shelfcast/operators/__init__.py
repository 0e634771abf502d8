"""DataFrame transformations for each data layer, and the generic operators they build on."""
