"""Recommendation models: training and article ranking."""
