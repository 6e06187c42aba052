"""Sentiment classifiers, the model registry, and isolation trees."""
