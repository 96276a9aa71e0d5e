"""Operators that turn collected text into training data for language models.

They import the library's general helpers. Nothing else in the library imports them.
"""
