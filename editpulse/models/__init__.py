"""Prediction and clustering models that support programme operations."""
