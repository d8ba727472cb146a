import random

import pytest

SCHEMA = ("doc_id bigint, text string, n_chars bigint, id bigint, score double, rows int, spans string, shard int, fingerprint string")


@pytest.fixture(scope="session")
def texts():
    """Made-up texts by id: prose, copies with other white space, near copies,
    passages put into other texts, empty and very long ones."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    found = {i: prose(rng.randint(5, 200)) for i in range(10, 60)}
    found |= {1: "", 2: None, 3: "  \t\n", 4: "ß Éa. 漢字, <|endoftext|> İ.", 5: "one", 6: "a a a a a a a a a a"}
    found |= {70: found[10], 71: found[10].replace(" ", " \n ", 3), 72: found[11] + " end", 73: found[10]}
    found |= {80: prose(30) + " " + passage + " " + prose(20), 81: prose(10) + " " + passage + ". " + prose(40)}
    found[90] = prose(60_000)
    found[91] = "x" * 300_000
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with one repeated row and columns named like those that the operators use."""
    rows = [(i, t, len(t or ""), 7, 0.5, 1, "s", 3, "f") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(5).persist()


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
