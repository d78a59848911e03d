"""Text-corpus operators against brute force, exact round trips and held-out rows.

All texts, pages and vectors are made up for the tests, some deliberately malformed.
"""

from __future__ import annotations

import base64
import gzip
import itertools
import os
import random
import re
import string
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aetriage.llm import (language, near_duplicates, packing, quality, segmentation,
                          token_totals, tokens, toxicity, vector_search, warc)

WORDS = [a + b for a in ("ba", "ko", "ri", "tu", "se") for b in ("na", "lo", "mi", "dra", "pe")]


def _docs(spark, texts, **extra):
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


ODD = [None, "", " \n\t", "x", "x", "one two three", "ONE two\nthree", "é " * 3000, "😀\x00 ﬁ"]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = list(ODD)
    for _ in range(12):
        base = _prose(rng, 60).split()
        for _ in range(rng.randrange(1, 14)):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(60)] = "edit" + str(rng.random())
            texts.append(" ".join(own))
    got = near_duplicates.near_duplicate_groups(
        spark, _docs(spark, texts), near_duplicates.Settings(words=4, block=4)).collect()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (k, len(s), group[k], group[k] == k) for k, s in enumerate(sets)]


def test_no_documents(spark):
    docs = _docs(spark, ["x"]).limit(0)
    assert near_duplicates.near_duplicate_groups(spark, docs).count() == 0
    model = language.learn_languages(docs.withColumn("lang", F.lit("en")))
    assert [r.lang_pred for r in language.identify_languages(
        _docs(spark, ["word"]), model).collect()] == ["und"]
    unlearned = toxicity.learn_toxicity(spark, docs.withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(_docs(spark, ODD), unlearned).count() == len(ODD)


def test_languages_of_new_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "ow"], "bb": ["sch", "ung", "ei"], "cc": ["que", "eau", "oi"]}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30))
    rows = [(k, text(lang), lang) for k, lang in enumerate(sorted(parts) * 40)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    fresh = _docs(spark, [text(lang) for lang in sorted(parts) * 5] + [None, "", "12 !?"])
    got = language.identify_languages(fresh, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == sorted(parts) * 5 + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got) and [r.ambiguous for r in got[-3:]] == [True] * 3
    code = language.codewords(12)
    assert min((a != b).sum() for a, b in itertools.combinations(code, 2)) >= 8


@pytest.mark.parametrize("n", [2, 3, 5, 6, 7, 12, 40])
def test_any_number_of_languages(spark, n):
    rng = random.Random(n)
    parts = {f"l{k:02d}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6)]
             for k in range(n)}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(40))
    rows = [(k, text(lang), lang) for k, lang in enumerate(sorted(parts) * 20)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = language.identify_languages(_docs(spark, [text(lang) for lang in sorted(parts) * 3]), model)
    got = got.orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == sorted(parts) * 3
    assert all(0 <= r.score <= 1 for r in got)


def test_long_texts_are_scored_in_little_memory():
    rng = np.random.default_rng(3)
    model = language.LanguageModel(
        ("aa", "bb", "cc", "dd", "ee"), language.codewords(5),
        rng.normal(size=(language.TRIGRAMS, 15)).astype(np.float32), np.ones((5, 15), np.float32))
    texts = ["", "ab cd", "", "word " * 400_000, None, "x", ""]
    tracemalloc.start()
    margins, counts = model.margins(pa.array(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * 2_000_000  # bytes for each character of the long text
    for text, own, n in zip(texts, margins, counts):
        grams, _ = language._trigrams(*language.utf8(pa.array([text], pa.string())))
        assert n == len(grams)
        assert own == pytest.approx(
            model.weights[grams].sum(0, dtype=float) / np.sqrt(max(n, 1)), abs=1e-6)


def test_rare_languages_are_sampled():
    from aetriage.llm.folds import sample_by_class
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    rows = spark.range(20_000).withColumn("lang", F.when(F.col("id") < 5, "rare").when(
        F.col("id") < 10, None).otherwise("common"))
    got = dict(sample_by_class(rows, "lang", "id", 1000).groupBy("lang").count().collect())
    assert got["rare"] == 5 and 400 < got["common"] < 600 and len(got) == 2


def test_toxicity_features_ignore_neighbours():
    import pyarrow as pa
    texts = ["a b1", "next", "0 z", "", "q!", "1x"]
    none = np.zeros(0, np.uint64), np.zeros(0)
    alone = np.vstack([toxicity.features(pa.array([t]), *none) for t in texts])
    for order in (range(6), (3, 0, 1, 5, 4, 2), (5, 4, 3, 2, 1, 0)):
        got = toxicity.features(pa.array([texts[k] for k in order]), *none)
        assert (got == alone[list(order)]).all()


def test_toxicity_of_new_texts(spark):
    rng = random.Random(3)

    def text(toxic):
        words = _prose(rng, 40).split()
        for k in rng.sample(range(40), 4 * toxic):
            words[k] = "zorg" + rng.choice(["", "en", "ette", "!"])
        return " ".join(words)
    rows = [(k, text(k % 4 == 0), int(k % 4 == 0)) for k in range(400)]
    model = toxicity.learn_toxicity(spark, spark.createDataFrame(
        rows, "doc_id long, text string, toxic int"))
    got = toxicity.score_toxicity(_docs(spark, [text(k % 2) for k in range(40)] + ODD), model)
    got = got.orderBy("doc_id").collect()
    assert [r.predicted for r in got[:40]] == [k % 2 for k in range(40)]
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 40 + len(ODD)


@pytest.fixture(scope="module")
def word_tokenizer():
    return tokens.tokenizer_file("word_bpe_49k.json")


def test_packing_covers_every_id_once(spark, word_tokenizer):
    from tokenizers import Tokenizer
    whole, rng = Tokenizer.from_str(word_tokenizer), random.Random(5)
    texts = ODD + ["A<|endoftext|>b <|ENDOFTEXT|>", "ΟΔΟΣ, İx.", "H\u0331adith J\u030cx,", "T\u0308 a"] + [
        _prose(rng, rng.choice([3, 80, 900])) for _ in range(40)]
    rows = packing.pack_documents(_docs(spark, texts), word_tokenizer).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for k, text in enumerate(texts):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in sorted(by_doc[k], key=lambda r: r.start):
            own = ids[at:at + r.length]
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), packing.crc32(own))
            at += r.length
        assert at == len(ids)
    for own in by_sequence.values():
        ends = [0] + list(itertools.accumulate(r.length for r in sorted(own, key=lambda r: r.offset)))
        assert sorted(r.offset for r in own) == ends[:-1] and ends[-1] <= 2048


def test_parts_have_the_ids_of_whole_texts(word_tokenizer):
    pieces = ["a", "é", "ß", "B", "Σ", "'s", "'ll", "'", " ", " ", "\n", ".", "!", "_", "-", "…",
              "\u0308", "\u0331", "1", "中", "<|", "|>", "<|endoftext|>", "&", "\x85"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(20_000)]
    encoder, whole = tokens.PartEncoder(word_tokenizer), Tokenizer.from_str(word_tokenizer)
    for text, own in zip(texts, encoder.rows(texts)):
        assert encoder.ids_of(own).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_step_groups_are_full_over_all_tasks(spark, word_tokenizer):
    rng = random.Random(9)
    docs = _docs(spark, [_prose(rng, rng.choice([20, 100, 500])) for _ in range(300)]).repartition(9)
    rows = packing.pack_documents(docs, word_tokenizer, step_tokens=4096).collect()
    sequences = defaultdict(set)
    for r in rows:
        sequences[r.context, r.step_group].add(r.sequence_id)
    for context in {c for c, _ in sequences}:
        own = [len(s) for (c, _), s in sorted(sequences.items()) if c == context]
        assert set(own[:-1]) <= {4096 // context}


def test_held_pieces_do_not_keep_their_document():
    packer = packing.Packer()
    ids = np.arange(100_001, dtype="<u4")
    list(packer.add(1, ids))
    held, = packer._pieces.values()
    assert held.ids.base is None and held.length == 100_001 % 2048


def test_totals_follow_changes(spark, scratch, word_tokenizer):
    def counted(texts):
        docs = _docs(spark, texts).select("doc_id", "text", F.lit("s").alias("source"),
                                          F.lit(None).cast("string").alias("lang"))
        return token_totals.count_tokens(docs, word_tokenizer)
    first, second = counted(["a b c", "d", None]), counted(["a b", "d", "e e"])
    inserts = first.withColumn("sign", F.lit(1))
    assert token_totals.commit_changes(spark, inserts, scratch, "one")
    assert not token_totals.commit_changes(spark, inserts, scratch, "one")
    token_totals.commit_changes(spark, token_totals.changes(first, second), scratch, "two")
    assert [(r.documents, r.tokens) for r in token_totals.totals(spark, scratch).collect()] == [(3, 5)]
    token_totals.commit_changes(spark, second.withColumn("sign", F.lit(-1)), scratch, "three")
    assert token_totals.totals(spark, scratch).count() == 0


def test_unfinished_batches_do_not_count(spark, scratch):
    group = "'s' as source, 'en' as lang, 't' as tokenizer"
    assert token_totals.totals(spark, scratch).count() == 0
    token_totals.commit_changes(spark, spark.sql(f"select {group}, 5 as tokens, 1 as sign"),
                                scratch, "done")
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        token_totals.commit_changes(spark, spark.sql(f"select {group}, 7 as tokens, 1 as sign"),
                                    scratch, "broken off")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert not os.path.exists(f"{scratch}/batch=broken off/_SUCCESS")
    assert [r[3:] for r in token_totals.totals(spark, scratch).collect()] == [(1, 5)]


def test_document_totals_come_from_changes(spark, sf0001, word_tokenizer, monkeypatch):
    commit, seen = token_totals.commit_changes, []

    def watched(spark, signed, folder, batch):
        signs = {r.sign for r in signed.select("sign").distinct().collect()}
        seen.append((signs, commit(spark, signed, folder, batch)))
    monkeypatch.setattr(token_totals, "commit_changes", watched)
    got = token_totals.document_token_totals(spark, sf0001).collect()
    assert seen == [({1}, True), ({1, -1}, True), ({1, -1}, False), ({1}, True)]
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    every = token_totals.count_tokens(docs, word_tokenizer).groupBy(*token_totals.KEYS).agg(
        F.count("*"), F.sum("tokens")).collect()
    assert set(map(tuple, got)) == set(map(tuple, every)) and len(got) == len(every)


def test_best_segmentations_equal_all_paths():
    content = segmentation.model_file("piece_bpe_32k.model")
    model, full = segmentation.Segmenter(content), SentencePieceProcessor(model_proto=content)
    pieces = {full.id_to_piece(k): (full.get_score(k), k) for k in range(full.get_piece_size())
              if not (full.is_byte(k) or full.is_control(k) or full.is_unknown(k))}

    def paths(word, start=0, score=0.0, ids=()):
        if start == len(word):
            yield score, ids
        for stop in range(start + 1, len(word) + 1):
            piece = pieces.get(word[start:stop])
            if piece:
                yield from paths(word, stop, score + piece[0], ids + (piece[1],))
            elif stop == start + 1:
                yield from paths(word, stop, score + model.fallback,
                                 ids + tuple(model._as_bytes(ord(word[start]))))
    texts = ["hello", "the cat", "x\ny", "é梦q", "a  b", "\x00z", "😀a", "zzzz zz",
             "a    b", "  a", "a   ", "   ", "if x:\n    y", "a \n  b"]
    for text, found in zip(texts, model.segment(texts, 4)):
        every = sorted(paths("▁" + text.replace(" ", "▁")), reverse=True)
        assert [s for s, _ in found] == pytest.approx([s for s, _ in every[:4]])
        assert len({tuple(i) for _, i in found}) == len(found)
        assert all(model.decode(ids) == text for _, ids in found)
    wide = "a" + " " * 3000 + "b"
    found, = model.segment([wide], 4)
    assert len(found) == 4 and all(model.decode(ids) == wide for _, ids in found)


def test_long_words_are_searched_in_little_memory():
    model = segmentation.Segmenter(segmentation.model_file("piece_bpe_32k.model"))
    rng = random.Random(2)
    word = segmentation.SPACE + "".join(rng.choices(string.ascii_lowercase, k=40_000))
    tracemalloc.start()
    paths = model.word_paths(word, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    assert len({ids for _, ids in paths}) == 4
    assert all(model.decode(np.array(ids)) == word[1:] for _, ids in paths)


def test_quality_of_odd_texts(spark):
    rng = random.Random(6)
    noise = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) + " " * (k % 9 == 0) for k in range(3000))
    repeated = _prose(rng, 300) + " ha" * 40
    texts = ODD + [_prose(rng, 300), "same words " * 200, repeated, noise]
    got = quality.judge_quality(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in got[-4:]] == [True, False, True, False]
    assert [r.n_words for r in got[:7]] == [0, 0, 0, 1, 1, 3, 3]
    assert got[-3].n_repeat_words == 400 and got[-1].base_failed is False


def test_quality_of_partly_random_texts(spark):
    rng = random.Random(7)

    def noise(n):  # random letters and digits, made up for the test
        words = ("".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(3, 9)))
                 for _ in range(n))
        return " ".join(words)[:n]
    clean = _prose(rng, 4000)
    encoded = base64.b64encode(rng.randbytes(12_000)).decode()
    texts = [clean[:n] for n in (600, 1500, 4000, 8192, 12_287)] + [
        noise(n) for n in (600, 1500, 4000, 9000)] + [
        clean[:15_000] + encoded[:15_000], clean[:8192] + "=" * 4095]
    got = quality.judge_quality(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept for r in got] == [True] * 5 + [False] * 6
    assert not any(r.base_failed for r in got)


def test_search_equals_sorting(spark):
    rng = np.random.default_rng(1)
    vectors = [list(map(float, rng.normal(size=6))) for _ in range(150)]
    vectors[3:40] = [vectors[2]] * 37
    vectors += [None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [], [0.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    items = vector_search.integer_vectors(frame)
    got = defaultdict(list)
    for r in vector_search.search(spark, items.where("vec_id % 20 = 0"), items, 20, 3, 16).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    dense = {k: np.floor(64 * np.array((v + [0.0] * 6)[:6])).astype(int)
             for k, v in enumerate(vectors) if v is not None and None not in v
             and np.isfinite(v).all()}
    for q in (k for k in dense if k % 20 == 0):
        best = sorted((-int(dense[q] @ v), k) for k, v in dense.items() if k != q)[:20]
        assert sorted(got[q]) == [(n, k, -s) for n, (s, k) in enumerate(best, 1)]


def test_archives_store_equal_pages_once(spark, scratch):
    big = "<p>é WARC/1.1\r\n" + "x" * 1000
    pages = [(1, "http://a/ b\r\n", big), (2, None, big), (3, "http://a/", "s"), (4, "", "s"),
             (5, "http://a/", None)]
    folder = f"{scratch}/warc"
    warc.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string"),
                        folder)
    rows = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: r.record_type for k, r in rows.items()} == {
        f"<urn:page:{k}>": "revisit" if k == 1 else "response" for k in range(1, 6)}
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert rows["<urn:page:1>"].payload_length == len(big.encode())
    assert bytes(rows["<urn:page:2>"].payload).decode() == big


def test_long_addresses_come_back(spark, scratch):
    url = "http://a/" + "b" * 70_000 + "/WARC/1.1"
    warc.write_archives(spark, spark.createDataFrame(
        [(1, url, "x"), (2, "http://a/", "y")], "page_id long, url string, html string"),
        f"{scratch}/warc")
    rows = warc.read_archives(spark, f"{scratch}/warc").collect()
    assert sorted((r.record_id, r.target_uri) for r in rows) == [
        ("<urn:page:1>", url), ("<urn:page:2>", "http://a/")]
    cut = b"WARC/1.1\r\nWARC-Type: response\r\n"  # cut short for the test
    assert [r[3:5] for r in warc.salvage(cut + _record("a", "x"))] == [
        ("header without end", None), (None, "<a>")]


def test_damage_costs_only_the_pages_it_touches(spark, scratch):
    rng = random.Random(8)
    pages = [(k, f"http://a/{k}", _prose(rng, 300)) for k in range(200)]
    pages[90] = (90, "http://a/90", "x" * (17 << 20))
    folder = f"{scratch}/warc"
    warc.write_archives(spark, spark.createDataFrame(
        pages, "page_id long, url string, html string").coalesce(1), folder)
    path, = (os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-"))
    with open(path, "rb") as f:
        data = f.read()
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 200
    at = len(data) // 10
    damaged = data[:at] + bytes(4096) + data[at + 4096:]  # corrupted for the test
    for content, least in ((data, 200), (damaged, 190)):
        found = [r for r in warc.salvage(content) if r[3] is None]
        assert len(found) >= least
        assert all(r[10].decode() == pages[int(r[4][10:-1])][2] for r in found)


def test_gaps_are_written_beside_the_records(spark, scratch):
    folder = f"{scratch}/warc"
    warc.write_archives(spark, spark.createDataFrame(
        [(k, f"http://a/{k}", f"page {k} " * 40) for k in range(9)],
        "page_id long, url string, html string").coalesce(1), folder)
    assert warc.list_records(spark, folder).count() == 9
    assert spark.read.parquet(f"{folder}-gaps").count() == 0
    path, = (os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-"))
    with open(path, "rb") as f:
        data = f.read()
    second = data.index(warc._MEMBER, 1)
    os.mkdir(f"{scratch}/damaged")
    with open(f"{scratch}/damaged/archive", "wb") as f:  # corrupted for the test
        f.write(data[:second + 20] + bytes(30) + data[second + 50:])
    rows = warc.list_records(spark, f"{scratch}/damaged")
    assert rows.columns == ["page_id", "payload_bytes", "payload_digest", "record_type",
                            "refers_to"]
    assert sorted(r.page_id for r in rows.collect()) == [0, *range(2, 9)]
    gaps = spark.read.parquet(f"{scratch}/damaged-gaps").collect()
    assert gaps and all(r.problem and r.member == second for r in gaps)


def _record(name, body):
    return (f"WARC/1.1\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(body)}\r\n\r\n"
            f"{body}\r\n\r\n").encode()


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_salvage_recovers_later_records(pack):
    parts = [pack(_record(k, k * 50)) for k in "abcd"]
    parts[1] = parts[1][:len(parts[1]) // 2]
    found = list(warc.salvage(b"".join(parts)))
    assert [r[4] for r in found if r[3] is None] == ["<a>", "<c>", "<d>"]
    assert any(r[3] for r in found)
    assert list(warc.salvage(b"")) == [] and list(warc.salvage(b"junk"))[0][3]


def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf0001)
    assert kept.columns == docs.columns and kept.count() >= 0.9 * docs.count()
    assert corpus_pipeline.run(spark, sf0001).select("doc_id").distinct().count() > 0
