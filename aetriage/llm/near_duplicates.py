"""Near-duplicate documents: banded MinHash, sequential Bayesian pruning, exact check.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold, and groups are the connected components of the links.

1. Every text becomes a sketch: set size, set fingerprint and MinHash signature.
   Texts with equal sets share one representative from here on, so thousands of
   copies cost one row.
2. Signatures are cut into bands.  Within a bucket (equal band) each member is
   first compared with one member drawn at random per bucket.  A group of near
   copies meets several such members over its bands, and nearly all of it is
   joined by a number of pairs that is linear in its size.
3. A pair's signatures are compared in batches.  After each batch the posterior
   of its similarity (uniform prior) decides: pairs that reach the threshold with
   less than the chosen miss probability are dropped at once.
4. Survivors are confirmed on their full sets.
5. Buckets that still hold more than one component are compared within, in blocks
   of members: every pair between components passes the same two tests, once, in
   the first band it shares.  Only confirmed links leave a task, and a link found
   spares the other pairs of its two components.  So no link is lost, and a family
   of texts just below the threshold makes no table of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.llm.components import connected_components
from aetriage.llm.id_filter import id_filter, place
from aetriage.llm.shingles import shingle_sets
from aetriage.llm.texts import slices, utf8
from aetriage.session import work_dir


@dataclass(frozen=True)
class Settings:
    """``words`` per shingle; links at ``percent`` similarity or more.

    ``bands`` x ``rows`` hashes make a signature: at 80 % similarity a pair
    shares no band with probability (1 - 0.8**5)**26, about 3 in 100,000.
    ``miss`` is the posterior below which a pair is dropped, after every
    ``batch`` hashes.  ``block`` members of a bucket are compared in one task.
    """

    words: int = 5
    percent: int = 80
    bands: int = 26
    rows: int = 5
    batch: int = 26
    miss: float = 1e-5
    block: int = 256

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


@lru_cache(maxsize=8)
def _multipliers(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return (rng.integers(0, 1 << 32, count, dtype=np.uint32) | np.uint32(1),
            rng.integers(0, 1 << 32, count, dtype=np.uint32))


def signatures(sets: list[np.ndarray], count: int) -> np.ndarray:
    """One row of ``count`` minima for every (non-empty) set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), count), np.uint32)
    for k, (a, b) in enumerate(zip(*_multipliers(count))):
        out[:, k] = np.minimum.reduceat((values ^ b) * a, starts)
    return out


def least_matches(settings: Settings) -> list[tuple[int, int]]:
    """After how many hashes a pair needs how many matches to stay.

    With a uniform prior, m matches in n hashes leave the similarity distributed
    as Beta(m + 1, n - m + 1), and the chance that it reaches t equals that of at
    most m successes in n + 1 trials of chance t.
    """
    t = settings.percent / 100
    out = []
    for n in range(settings.batch, settings.hashes + 1, settings.batch):
        below, m = 0.0, -1
        while below < settings.miss:
            m += 1
            below += comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)
        out.append((n, m))
    return out


def sketch(docs: DataFrame, settings: Settings) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature``; without words the last two are null."""
    def run(batches):
        for whole in batches:
            for batch in slices(whole, "text"):
                sets = shingle_sets(*utf8(batch.column(1)), settings.words)
                full = [s for s in sets if len(s)]
                sigs = iter(signatures(full, settings.hashes) if full else ())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                              for s in sets], pa.binary()),
                    pa.array([next(sigs).tobytes() if len(s) else None for s in sets],
                             pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, signature binary")


def _full_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` of the documents in ``nodes`` (and of a few others)."""
    wanted = id_filter(nodes, "node")

    def run(batches):
        for whole in batches:
            chosen = whole.filter(pa.array(wanted(whole.column(2).to_numpy())))
            for batch in slices(chosen, "text"):
                sets = shingle_sets(*utf8(batch.column(1)), words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "shingles"])
    return docs.select("doc_id", "text", place("doc_id")).mapInArrow(
        run, "node long, shingles binary")


def _beside(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Attach ``column`` of both nodes of every pair."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("node").alias(side),
                                        F.col(column).alias(f"{column}_{side}")), side)
    return pairs.select("a", "b", f"{column}_a", f"{column}_b")


def _alive(one: np.ndarray, other: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Rows whose signatures leave a real chance of reaching the threshold."""
    alive, done = np.arange(len(other)), 0
    matches = np.zeros(len(other), int)
    for n, least in bounds:
        left = one if len(one) == 1 else one[alive]
        matches[alive] += (left[:, done:n] == other[alive, done:n]).sum(1)
        alive, done = alive[matches[alive] >= least], n
    return alive


def _similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sorted sets ``others`` reach the threshold with ``one``."""
    sizes = np.array([len(s) for s in others])
    values = np.concatenate(others)
    found = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    shared = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * shared >= percent * (len(one) + sizes - shared)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, width)


def _plausible(pairs: DataFrame, settings: Settings) -> DataFrame:
    bounds = least_matches(settings)

    def run(batches):
        for batch in batches:
            alive = pa.array(_alive(_matrix(batch.column(2), settings.hashes),
                                    _matrix(batch.column(3), settings.hashes), bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).take(alive) for k in (0, 1)], ["a", "b"])
    return pairs.mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, settings: Settings) -> DataFrame:
    def run(batches):
        for batch in batches:
            keep = [bool(_similar(np.frombuffer(x.as_buffer(), np.uint64),
                                  [np.frombuffer(y.as_buffer(), np.uint64)], settings.percent)[0])
                    for x, y in zip(batch.column(2), batch.column(3))]
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])
    return pairs.mapInArrow(run, "a long, b long")


def _links_between(members: DataFrame, settings: Settings) -> DataFrame:
    """Links between components within each bucket.

    ``members`` holds ``bucket, band, members, node, component, signature, shingles``.
    Each block of a bucket's members meets each other block in a group of its own.
    """
    bounds = least_matches(settings)

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        column = {name: table[name].to_numpy() for name in ("node", "component", "part", "band")}
        component, part, band = (column[k].copy() for k in ("component", "part", "band"))
        marks = _matrix(table["signature"], settings.hashes)
        in_bands = marks.reshape(len(marks), settings.bands, settings.rows)
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["shingles"]]
        one_block, links = part.min() == part.max(), []
        for i in range(len(marks)):
            other = component[i + 1:] != component[i]
            if not one_block:
                other &= part[i + 1:] != part[i]
            at = i + 1 + np.flatnonzero(other)
            at = at[_alive(marks[i:i + 1], marks[at], bounds)] if len(at) else at
            if len(at):
                at = at[(in_bands[i] == in_bands[at]).all(2).argmax(1) == band[i]]
            if len(at):
                for j in at[_similar(sets[i], [sets[j] for j in at], settings.percent)]:
                    if component[i] != component[j]:
                        links.append((column["node"][i], column["node"][j]))
                        component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    blocks = F.ceil(F.col("members") / settings.block).cast("int")
    part = F.pmod(F.hash("node"), blocks)
    # Block p of n meets itself alone in (p, p) and every other block q in (min, max).
    return members.withColumn("part", part).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumns({
            "low": F.least("part", "partner"), "high": F.greatest("part", "partner")}).drop(
        "members", "partner").groupBy("bucket", "low", "high").applyInArrow(
        run, "a long, b long")


def near_duplicate_groups(spark: SparkSession, docs: DataFrame,
                          settings: Settings = Settings()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` (unique, never null) and ``text``; other columns
    are ignored.  ``component_id`` is the smallest document of the group, the only
    one with ``kept``.  A null or wordless text has no shingles and stays alone.
    """
    root = work_dir(spark, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = written(sketch(texts, settings), "sketches")
    nodes = written(sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "nodes")

    width = settings.rows * 4
    buckets = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
                           .alias("band"), "signature").select(
        "node", "band", F.expr(f"xxhash64(band, substring(signature, band * {width} + 1, {width}))")
        .alias("bucket"))
    pivots = written(buckets.groupBy("bucket").agg(
        F.count("node").alias("members"),
        F.min(F.struct(F.xxhash64("node", "bucket"), "node"))["node"].alias("pivot"))
        .where("members > 1"), "pivots")
    members = written(buckets.join(pivots, "bucket"), "members")
    sets = written(_full_sets(texts, members.select("node"), settings.words), "sets")

    pairs = members.where("node <> pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    likely = written(_plausible(_beside(pairs, nodes, "signature"), settings), "likely")
    links = written(_confirmed(_beside(likely, sets, "shingles"), settings), "links")
    groups = connected_components(spark, links)

    # In a bucket of two, the only pair has been compared.
    named = members.where("members > 2").join(groups, "node", "left").select(
        "bucket", "band", "members", "node", F.coalesce("component", "node").alias("component"))
    mixed = named.groupBy("bucket").agg(F.min("component").alias("x"),
                                        F.max("component").alias("y")).where("x < y")
    unsettled = named.join(mixed.select("bucket"), "bucket").join(
        nodes.select("node", "signature"), "node").join(sets, "node")
    more = written(_links_between(unsettled, settings), "more-links")
    groups = connected_components(spark, links.union(more))

    classes = written(nodes.select("set_key", "node").join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id")), "classes")
    # A key of its own for every text without words keeps them from meeting in one task.
    keyed = sketches.select("doc_id", "n_shingles", F.coalesce(
        "set_key", F.col("doc_id").cast("string").cast("binary")).alias("set_key"))
    return keyed.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` over four-word shingles."""
    return near_duplicate_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 Settings(words=4))
