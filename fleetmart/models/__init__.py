"""Forecasting, clustering and scoring models."""
