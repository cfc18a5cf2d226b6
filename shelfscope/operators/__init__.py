"""Corpus analyses implemented as DataFrame transformations."""
