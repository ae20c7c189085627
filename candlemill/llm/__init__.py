"""Operators that turn a raw corpus into training data for language models.

The rest of the library does not depend on this package. ``queries`` applies each operator to a data folder.
"""
