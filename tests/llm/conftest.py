"""Small tables with odd rows, shared by the tests of the training-data operators."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = "ka lo mi ne ru ta vo si pe du ba ze".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


@pytest.fixture(scope="session")
def folder(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: missing, blank, short, repeated, very long, and in several scripts."""
    rng = random.Random(5)
    base = words(rng, 80)
    return [
        None,
        "",
        " \t\n ",
        "one",
        "One",
        "one two",
        " ".join(base),
        " ".join(base),
        "\n".join(base).upper(),
        " ".join([*base[:79], "changed"]),
        "naïve Ünïcode ÄÖÜ 漢字 🙂 <|endoftext|> don't",
        "x" * 30_000,
        "same " * 4_000,
        " ".join(words(rng, 20_000)),
        "a\x00b \x1f c d",
    ]
