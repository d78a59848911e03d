"""Alignment of two tokenizers against a brute-force version over whole texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aetriage.llm import token_alignment
from aetriage.llm.segmentation import model_file
from aetriage.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def files():
    return tokenizer_file("byte_bpe_50k.json"), model_file("piece_bpe_32k.model")


def _spans(ids, data_of):
    at, spans = 0, []
    for k in ids:
        spans.append((at, at + len(data_of[k]), k))
        at += len(data_of[k])
    return spans


def _expected(texts, files):
    """Measures of every text, from all pairs of tokens."""
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    letters, b_bytes = token_alignment._byte_letters(), {}
    a_bytes = {k: bytes(letters[c] for c in token) for token, k in a.get_vocab().items()
               if token != "<|endoftext|>"}
    for k in range(b.get_piece_size()):
        piece = b.id_to_piece(k)
        b_bytes[k] = bytes([int(piece[3:5], 16)]) if b.is_byte(k) else piece.replace("▁", " ").encode()
    links, count = [], Counter()
    for text in texts:
        data = (" " + (text or "")).encode()
        x = _spans(a.encode(" " + text, add_special_tokens=False).ids, a_bytes) if text else []
        y = _spans(b.encode(text), b_bytes) if text else []
        if any(b"".join(d[k] for _, _, k in s) != data for s, d in ((x, a_bytes), (y, b_bytes))):
            x = y = []
        own = [(i, j) for p, q, i in x for r, s, j in y if p < s and r < q]
        count.update(own)
        common = sorted({q for _, q, _ in x} & {s for _, s, _ in y})
        groups = ["|".join(",".join(str(k) for p, q, k in side if low <= p < high)
                           for side in (x, y)) for low, high in zip([0] + common, common)]
        links.append((len(x), len(y), groups, own))
    best = defaultdict(int)
    for (_, j), n in count.items():
        best[j] = max(best[j], n)
    return [(n_a, n_b, len(groups), len(own), sum(count[p] == best[p[1]] for p in own),
             sum(count[p] for p in own),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for n_a, n_b, groups, own in links]


ODD = [None, "", " ", "   ", "x", "x", "x ", " x", "a  b   c", "a \n\n b\t", "<|endoftext|>", "<s> </s>",
       "<0x41> <unk>", "▁under", "é梦 😀\x00 ﬁ", " a   b", "it's   'll 12a_b", "\x1c a\x85 b",
       "q" * 3000, " " * 3000 + "end", "tab\t \tx", "Ã©Ġ"]


def _check(spark, texts, files, **more):
    docs = spark.createDataFrame([(t, "clash", k, 0) for k, t in enumerate(texts)],
                                 "text string, block string, doc_id long, n_a long")
    got = token_alignment.align_tokens(spark, docs, *files, **more).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(k, *m) for k, m in enumerate(_expected(texts, files))]


def test_equals_brute_force(spark, files):
    rng = random.Random(3)
    words = ["the", "Étude", "über", "tokens,", "mis-\naligned", "12.5", "naïve", "\n\n", "don't", "  ", "漢字"]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(60)]
    texts += [texts[-1]] * 30
    rng.shuffle(texts)
    _check(spark, texts, files)
    _check(spark, texts, files, block_bytes=40)


def test_no_documents(spark, files):
    _check(spark, [], files)
    _check(spark, [None, ""], files)


def test_table_is_forgotten_when_full(files, monkeypatch):
    monkeypatch.setattr("aetriage.llm.tokens.REMEMBERED", 5)
    aligner = token_alignment.Aligner(*files)
    for text in ("a b c", "d e f g", "a b c"):
        pairs, n = token_alignment._count_links(aligner, [text], [2])
        assert n.sum() == 2 * sum(m[3] for m in _expected([text], files))


def test_query_covers_every_document(spark, sf0001, files):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    got = {r.doc_id: r for r in token_alignment.document_alignments(spark, sf0001).collect()}
    a = Tokenizer.from_str(files[0])
    assert got.keys() == {r.doc_id for r in rows}
    assert all(got[r.doc_id].n_a in (0, len(a.encode(" " + (r.text or "")).ids)) for r in rows)
