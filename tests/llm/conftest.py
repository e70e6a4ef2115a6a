"""Small document tables that the tests build, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone light paper north winter garden letter silver morning window market bridge island summer valley".split()


def prose(rng: random.Random, n: int) -> str:
    words = [rng.choice(WORDS) + rng.choice(["", "s", "ed", "er", "ly"]) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 or i == n - 1 else "") for i, w in enumerate(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Null, empty and blank texts, copies, near copies, shared passages, repetition, and a long text."""
    rng = random.Random(5)
    out: dict[int, str | None] = {i: prose(rng, rng.randrange(3, 260)) for i in range(70)}
    out |= {100: None, 101: "", 102: " \n\t ", 103: "one", 104: "One", 105: "two words", 106: "a a a " * 90, 107: prose(rng, 9000)}
    out |= {200 + i: out[7] for i in range(5)}
    passage = prose(rng, 40)
    for i in range(12):
        near = out[20 + i % 3].split()
        near[rng.randrange(len(near))] = "changed"
        out[300 + i] = " ".join(near)
        out[400 + i] = f"{prose(rng, 30)}\n{passage} é{prose(rng, 30)}"
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names could clash with the operators' own."""
    rows = [(i, t, "x", 1, i % 3) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, name string, start int, kept int").repartition(5)


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)
