"""Small tables that the tests of the text operators build."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A function that makes up a text of so many random words."""
    def make(seed: int, n: int = 60) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))
    return make
