"""Errors that callers may want to tell apart."""

from __future__ import annotations


class NothingToLearn(ValueError):
    """The labels that a model needs are missing."""
