"""Fake news classifiers and model persistence."""
