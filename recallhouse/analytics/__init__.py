"""Descriptive analytics on study habits and learning outcomes."""
