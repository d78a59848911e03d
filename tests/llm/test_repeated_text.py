"""Removal of repeated byte strings against a brute-force version.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random

from aetriage.llm import repeated_text


def _expected(texts, length=100):
    seen, removed = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            own = data[k:k + length]
            if own in seen:
                gone[k:k + length] = b"\1" * length
            seen.add(own)
        spans = bytes(gone).decode("latin-1").split("\0")
        removed[doc_id] = (len(data), sum(map(bool, spans)),
                           bytes(b for b, g in zip(data, gone) if not g))
    return removed


def _texts():
    rng = random.Random(1)

    def prose(n):
        return "".join(rng.choice("abcdefgh éß\n") for _ in range(n))
    passages = [prose(n) for n in (99, 100, 101, 150, 400, 3000)]
    texts = {5: None, 6: "", 7: "short", 8: "=" * 700, 9: "ab" * 400, 10: "é" * 120}
    for k in range(60):
        parts = [prose(rng.choice([0, 1, 40, 300]))]
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(passages), prose(rng.choice([0, 3, 200]))]
        texts[-100 + 7 * k if k % 7 else 1000 + k] = "".join(parts)
    texts[500], texts[501] = texts[1000] + passages[5], texts[1000] + passages[5]
    return texts


def _same(spark, texts):
    rows = spark.createDataFrame([(t, k, "clash", "clash") for k, t in texts.items()],
                                 "text string, doc_id long, start string, found string")
    got = {r.doc_id: r for r in repeated_text.remove_repeats(spark, rows.repartition(5)).collect()}
    want = _expected(texts)
    assert got.keys() == want.keys()
    for k, (n_bytes, n_spans, kept) in want.items():
        assert (got[k].n_bytes, len(got[k].spans), bytes(got[k].kept)) == (n_bytes, n_spans, kept)


def test_equals_brute_force(spark):
    _same(spark, _texts())


def test_equals_brute_force_in_small_segments(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "_SEGMENT", 512)
    monkeypatch.setattr(repeated_text, "_HELD", 40)
    _same(spark, _texts())


def test_documents_without_id_or_rows(spark):
    line = "the same line of more than a hundred bytes, made up for this test, " * 3
    docs = spark.createDataFrame([(None, line), (None, line), (1, line)], "doc_id long, text string")
    got = {(r.doc_id, len(r.kept)) for r in repeated_text.remove_repeats(spark, docs).collect()}
    assert got == {(None, len(line)), (1, len(_expected({1: line})[1][2]))}
    assert repeated_text.remove_repeats(spark, docs.limit(0)).count() == 0


def test_query_gives_digests(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    want = _expected({r.doc_id: r.text for r in docs.collect()})
    got = repeated_text.text_without_repeats(spark, sf0001).collect()
    assert {tuple(r) for r in got} == {
        (k, n, n - len(kept), spans, hashlib.sha256(kept).hexdigest())
        for k, (n, spans, kept) in want.items()}
