from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCS = "doc_id long, text string, source string, marks string, base string"


@pytest.fixture(scope="session")
def spark():
    from riskloom.session import checkpoint_dir, get_session
    s = get_session("local[4]", shuffle_partitions=4)
    checkpoint_dir(s)
    return s


@pytest.fixture(scope="session")
def words():
    import random
    rng = random.Random(1)
    return lambda n: [("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark, words):
    """Copies, near copies, a shared passage, repeated rows, NULLs, empty, tiny and repetitive texts."""
    passage, one, two = " ".join(words(70)), words(150), words(150)
    near = [*one[:75], "changed", *one[76:]]
    texts = [" ".join(one), " ".join(one), " ".join(near), " ".join(two) + " " + passage, passage + " é " + " ".join(words(60)),
             None, "", "   \n", "Ünïcode ÀÉ", "ab " * 200, "ab " * 150, "one two", "One  TWO", " ".join(words(3000))]
    rows = [(i, t, "s", "m", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], rows[3], (None, " ".join(one), None, None, None)], DOCS)
