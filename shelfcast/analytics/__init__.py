"""Demand time series and planning reports."""
