import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_hit string, _runs int"


def _prose(seed: int, n: int) -> list[str]:
    """Made-up words, different for every seed."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnoprstuvwz", k=draw.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="session")
def prose():
    return _prose


@pytest.fixture(scope="session")
def documents(spark, prose):
    """Small made-up documents: copies, near copies, shared passages, odd and empty texts, clashing columns."""
    base = prose(1, 300)
    edited = base.copy()
    edited[10], edited[200] = "changed", "again"
    passage = prose(2, 60)
    lines = [" ".join(prose(100 + k, 6)) for k in range(12)]
    texts = [
        " ".join(base), " ".join(edited), "  ".join(base), " ".join(prose(3, 80) + passage + prose(4, 40)),
        " ".join(prose(5, 30) + passage + passage), "\n".join(lines), "\n".join([*prose(6, 3), *lines[2:9], "end"]),
        "\n".join(lines[:2] * 4), None, "", " \t\n\n ", "one two three", "ONE two\tthree", "one two three four five",
        "\x00\x1c odd 　 space", "1 2 3 ... !!", "é" * 70_000, " ".join(prose(7, 30_000)),
    ]
    rows = [(k, t, "en" if k % 2 else None, f"s{k % 3}" if k % 4 else None, "clash", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)
