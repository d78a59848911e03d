"""Exact top-k search by inner product over sparse integer vectors.

Candidates lie in blocks, each an inverted index from dimension (term) to its weights.
A block of queries meets every candidate block.  Term by term, the queries' weights are
scattered over the term's postings into dense score arrays; each block pair then gives
its best ``k`` per query, and a merge over all blocks gives the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, weights``: every component times ``scale``, rounded down.

    Vectors that are null or hold null, infinite or NaN components are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
        .alias("weights"))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """``ids, width, weights``: up to ``size`` vectors each, shorter ones filled with zeros.

    Weights are stored in the smallest integer type that holds a block's values.
    """
    def pack(rows: pa.Table) -> pa.RecordBatch:
        ids = rows["vec_id"].to_numpy()
        lists = rows["weights"].combine_chunks()
        lengths = np.asarray(lists.value_lengths())
        dense = np.zeros((len(ids), max(int(lengths.max()), 1)), np.int64)
        dense[np.arange(dense.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        order = np.argsort(ids, kind="stable")
        kind = np.result_type(np.int16, np.min_scalar_type(dense.min()),
                              np.min_scalar_type(-1 - dense.max()))
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[order].tobytes()]), pa.array([dense.shape[1]], pa.int32()),
             pa.array([dense[order].astype(kind).tobytes()])], ["ids", "width", "weights"])

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= size:
                table = pa.Table.from_batches(held)
                yield pack(table.slice(0, size))
                held = table.slice(size).to_batches()
        if sum(b.num_rows for b in held):
            yield pack(pa.Table.from_batches(held))
    return vectors.mapInArrow(run, "ids binary, width int, weights binary")


def _unpack(ids: bytes, width: int, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block, and its weights with one row per term."""
    numbers = np.frombuffer(ids, np.int64)
    kind = np.dtype(f"i{len(weights) // (len(numbers) * width)}")
    return numbers, np.ascontiguousarray(np.frombuffer(weights, kind).reshape(-1, width).T)


def _longest(vectors: np.ndarray) -> float:
    return float(np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=0).max()))


def _scores(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Inner products, accumulated one term at a time.

    No product exceeds the product of the longest vectors' lengths, which decides the
    integer type; sums that leave it on the way come back, as integers wrap around.
    """
    most = 1.01 * _longest(queries) * _longest(items) + 1
    kind = next((t for t in (np.int16, np.int32) if most < np.iinfo(t).max), np.int64)
    queries, items = queries.astype(kind), items.astype(kind)
    scores = np.zeros((queries.shape[1], items.shape[1]), kind)
    products = np.empty_like(scores)
    for wanted, weights in zip(queries, items):
        asked, posted = np.flatnonzero(wanted), np.flatnonzero(weights)
        if 2 * len(asked) * len(posted) > scores.size:
            scores += np.multiply(wanted[:, None], weights, out=products)
        elif len(asked) and len(posted):
            scores[np.ix_(asked, posted)] += wanted[asked, None] * weights[posted]
    return scores


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; ties go to the lower place."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate((above, np.flatnonzero(scores == least)[:k - len(above)]))


def _merged(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of every query among ``query, id, score`` arrays."""
    query, ids, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], ids[kept], score[kept]


def search(spark: SparkSession, queries: DataFrame, items: DataFrame, k: int = 20,
           query_block: int = 256, item_block: int = 2048) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best items of every query.

    Both inputs hold ``vec_id`` and integer ``weights`` (see ``integer_vectors``);
    ids are unique, and a query never finds its own id.  Ties go to the smaller id.
    Scores must fit 64 bits.

    Item blocks are dealt into slots and every query block visits each slot.  The merge
    join hands a task all item blocks of its slot for one query block before the next, so
    the task merges their results and passes on ``k`` rows per query.
    """
    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = _blocks(items, item_block).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = _blocks(queries, query_block).select(
        F.col("ids").alias("query_ids"), F.col("width").alias("query_width"),
        F.col("weights").alias("query_weights"),
        F.explode(F.expr(f"sequence(0L, {slots - 1}L)")).alias("slot"))

    def run(batches):
        def rows():
            return pa.RecordBatch.from_arrays(
                [pa.array(c) for c in _merged(found, k)], ["query_id", "vec_id", "score"])

        current, found = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                if row["query_ids"] != current:
                    if found:
                        yield rows()
                    current, found = row["query_ids"], []
                    query_ids, wanted = _unpack(current, row["query_width"],
                                                row["query_weights"])
                ids, weights = _unpack(row["ids"], row["width"], row["weights"])
                for query, own in zip(query_ids, _scores(wanted, weights)):
                    best = _best(own, k + 1)
                    best = best[ids[best] != query]
                    found.append((np.full(len(best), query), ids[best],
                                  own[best].astype(np.int64)))
                if len(found) > 64 * query_block:
                    found = [_merged(found, k)]
        if found:
            yield rows()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return asked.join(placed.hint("merge"), "slot").drop("slot").mapInArrow(
        run, "query_id long, vec_id long, score long").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    items = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return search(spark, items.where("vec_id % 20 = 0"), items)
