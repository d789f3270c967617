"""Small made-up corpora for the operators' tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve".split()


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """Texts with copies, near copies, missing and empty ones, repeated ids, a long text,
    and a column whose name operators use themselves."""
    base = [prose(i, 40 + i) for i in range(20)]
    edited = [" ".join(t.split()[:-1] + ["xx"]) for t in base[:8]]
    texts = [*base, *edited, *base[:5], base[0].upper(), "", " \n\t ", None, "one", "One", "two words", "word " * 3000, prose(99, 4000)]
    rows = [(i, t, "en", i) for i, t in enumerate(texts)] + [(0, base[0], "en", 0), (None, base[1], None, 1), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long").repartition(5)


@pytest.fixture(scope="session")
def nothing(corpus):
    return corpus.where(F.lit(False))
