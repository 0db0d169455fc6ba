"""Forecasting and scoring models. Each is saved as a warehouse table and loaded for inference."""
