"""Demand models: data splitting, training, forecasting and evaluation."""
