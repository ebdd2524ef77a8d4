"""Documents with the odd rows every job must stand. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, tokens string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    syllables = ["ra", "to", "men", "li", "su", "dor", "an", "pek", "vi", "zha", "un", "ki"]
    made = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." * (i % 9 == 8) for i, w in enumerate(made))


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    copy = prose(3, 120)
    return {
        0: None,
        1: "",
        2: " \n\t ",
        3: "One",
        4: "one",
        5: copy,
        6: copy,
        7: copy + " end",
        8: "a  b \n\n c's don't !'s <|endoftext|> x y é,́ 日本語。",
        9: prose(4, 30_000),
        10: "spam " * 400,
        11: "".join(["x"] * 300),
        **{i: prose(i, 40 + i) for i in range(12, 40)},
    }


@pytest.fixture(scope="session")
def odd_docs(spark, scratch, odd_texts):
    """The texts as a stored table with columns whose names jobs use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "ab"[i % 2], None, None, "own", "own") for i, t in odd_texts.items()]
    path = os.path.join(scratch, "odd-documents")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
