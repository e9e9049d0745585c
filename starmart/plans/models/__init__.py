"""Forecasting, scoring and other models trained on the mart."""
