"""Event logs of made-up chats, and vector search against all products."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import chat, vector_search

parts = st.lists(st.sampled_from([*chat.CONTROL_STRINGS, "\\", "<", "[", "\n", "|", "s>", "a", "é"])).map("".join)


@given(st.lists(st.tuples(parts, parts)))
@settings(max_examples=300, deadline=None)
def test_rendered_turns_read_back(turns):
    formatted, loss = chat.render(turns)
    assert chat.read_turns(formatted) == turns
    assert formatted.count(chat.TURN_END) == len(turns)
    assert [chat.unescape(formatted[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]


def test_events_fold_into_final_messages(spark):
    # Made-up logs; the second user message is edited, the answer regenerated.
    events = [
        (1, 1, "delta", "u1", "user", "Hel"),
        (1, 2, "delta", "u1", "user", "lo"),
        (1, 3, "delta", "a1", "assistant", "wrong"),
        (1, 4, "regenerate", "a1", None, None),
        (1, 5, "delta", "a1", "assistant", "Hi"),
        (1, 6, "delta", "u2", "user", "old"),
        (1, 7, "edit", "u2", "user", "new</s>"),
        (2, None, "delta", None, None, None),
        (None, 1, "delta", "x", "user", "lost"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, kind string, message string, role string, text string")
    found = {r.conv_id: r for r in chat.render_conversations(log.repartition(4)).collect()}
    assert chat.read_turns(found[1].formatted) == [("user", "Hello"), ("assistant", "Hi"), ("user", "new</s>")]
    assert "</s>" not in found[1].formatted
    assert found[2].n_turns == 1 and len(found) == 2
    assert chat.render_conversations(log.where("false")).count() == 0


def test_top_products_equal_all_products(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 8)
    rng = np.random.default_rng(4)
    vectors = {i: [float(x) for x in rng.normal(size=6)] for i in range(600)}
    vectors |= {i: vectors[0] for i in range(600, 640)}
    odd = {700: None, 701: [1.0, None], 702: [math.nan] * 6, 703: [math.inf] * 6}
    path = f"{scratch}/vectors"
    spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>").write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    found = vector_search.top_products(stored, stored.where("vec_id % 20 = 0"), 5).collect()
    ids, whole = np.array([*vectors]), np.floor(256 * np.array([*vectors.values()])).astype(np.int64)
    expected = set()
    for query in ids[ids % 20 == 0]:
        scores = whole @ whole[query]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:5]
        expected |= {(query, rank + 1, ids[k], scores[k]) for rank, k in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert vector_search.top_products(stored.where("false"), stored.where("false"), 5).count() == 0
