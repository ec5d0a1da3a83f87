"""Vocabulary extraction and language detection for notes."""
