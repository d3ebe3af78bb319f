"""Small documents that the tests of this folder share."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: null, empty, without words, one word, and very long."""
    return [None, "", " \n\n", "...!", "x", "Ünïcode — wörds\tand more", "a b c " * 40_000, "word" * 20_000]
