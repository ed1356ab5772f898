"""Forecasting models: boosted trees, a linear model and an additive time series model."""
