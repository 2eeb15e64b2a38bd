"""Forecasting models. `series` fits one model per location; `pooled` fits one across all locations."""
