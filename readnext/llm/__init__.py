"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this subpackage. An operator that adds columns replaces input columns of the same
names and keeps all others.
"""
