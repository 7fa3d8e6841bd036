"""Intermediate tables of the corpus operators."""

from careloom.sources.scratch import discard, materialize

__all__ = ["discard", "materialize"]
