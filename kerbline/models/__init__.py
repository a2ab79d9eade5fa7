"""Tariff, forecasting and scoring models, each fitted on its input tables."""
