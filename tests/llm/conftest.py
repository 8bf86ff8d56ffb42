"""Fixtures for the corpus operators."""

import pytest

from curbtime.operators.joins import lookup_join


@pytest.fixture
def salted_joins(monkeypatch) -> None:
    """Force the salted join path used when lookup tables are too large to broadcast."""
    monkeypatch.setattr(lookup_join, "__defaults__", ("left", 0))
