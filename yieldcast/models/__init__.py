"""Regression models: cross-validation, model selection, persistence and inference."""
