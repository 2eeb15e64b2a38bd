"""Operators that turn raw documents and web pages into training data for language models.

This package uses the library's shared helpers, but the rest of the library does not import it.
"""
