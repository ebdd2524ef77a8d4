"""Fill-in-the-middle documents against a plain version, one document at a time."""

from __future__ import annotations

import hashlib
import re

from farelake.llm import fill_in_middle as fim


def plainly(doc_id, text: str, percent: int = 90, suffix_first: int = 20) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(units)
    if not n or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < suffix_first:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_equal_a_plain_version_and_read_back(spark, odd_docs, odd_texts):
    # Markers in texts, parts of markers at every cut, and characters of one to four bytes; made up for the test.
    more = {100: "a <P> b", 101: "<M>", None: "no id <S", **{k: "<<P<S>>é日😀\x00\n"[: k % 13] + "<M" * (k % 5) for k in range(102, 160)}}
    extra = spark.createDataFrame([(i, t, "own", "own") for i, t in more.items()], "doc_id long, text string, output string, n string")
    for docs, texts in ((odd_docs, odd_texts), (extra, more)):
        rows = fim.fill_in_middle(docs).select("*", fim.original_text().alias("restored")).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row.doc_id] or ""
            assert tuple(row)[1:6] == plainly(row.doc_id, text)
            assert row.restored == text
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_shares_and_markers_are_parameters(spark, odd_docs, odd_texts):
    markers = ("[pre]", "[suf]", "[mid]")
    found = fim.fill_in_middle(odd_docs, markers=markers, percent=100, suffix_first_percent=100)
    rows = found.select("*", fim.original_text(markers=markers).alias("restored")).collect()
    assert {r.form for r in rows if odd_texts[r.doc_id]} == {"spm"}
    assert all(r.restored == (odd_texts[r.doc_id] or "") for r in rows)


def test_no_documents(no_docs):
    assert fim.fill_in_middle(no_docs).count() == 0
