"""Data quality contracts, layer audits and the feature registry."""
