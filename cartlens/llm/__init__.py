"""Operators that turn web pages, documents and chat logs into training data for language models.

Nothing else in cartlens imports this package, so it can be left out of an installation.
"""
