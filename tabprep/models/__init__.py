"""Classifier persistence, training and scoring."""
