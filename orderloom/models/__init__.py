"""Segmentation and prediction models. Predictive jobs hold out the most recent orders as a test set."""
