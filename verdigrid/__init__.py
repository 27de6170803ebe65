"""Spark pipelines for monthly vegetation and weather panel data and forecasts on lon/lat grids."""

__version__ = "0.1.0"
