"""Token totals kept current by signed changes.

Totals are sums, so a change of one document never needs the others: an insert adds its
count, a delete takes it away, and a revised count does both.  Each batch of changes is
first summed by source, language and tokenizer version, then written under its own name.
A batch that comes again finds its name taken and changes nothing.  One that broke off
left no success mark and is written again, and rows it may have left count once, since
a batch has one row per group.  Totals are the sum over all batches.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.llm.texts import texts_of, with_columns
from aetriage.llm.tokens import PartEncoder, tokenizer_file
from aetriage.session import work_dir
from aetriage.sources.tables import matching_paths, path_exists

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, tokens`` of every document; a null text has none.

    ``tokenizer`` is the content of a tokenizer file.  Its version is the file's CRC-32.
    """
    encoder: list[PartEncoder] = []

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if not encoder:
            encoder.append(PartEncoder(tokenizer))
        rows = encoder[0].rows(list(texts_of(batch.column(0))))
        return [pa.array(map(encoder[0].count_of, rows), pa.int64())]

    version = f"{zlib.crc32(tokenizer.encode()):08x}"
    return with_columns(docs, "text", "tokens long", compute, keep=["doc_id", "source", "lang"]
                        ).select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"),
                                 "tokens")


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes that turn the counts ``before`` into those ``after``.

    Both have the columns of ``count_tokens`` with one row per document and tokenizer.
    Documents that stay the same make no row.
    """
    signed = before.withColumn("sign", F.lit(-1)).unionByName(after.withColumn("sign", F.lit(1)))
    return signed.groupBy("doc_id", *KEYS, "tokens").agg(F.sum("sign").alias("sign")).where(
        "sign <> 0")


def commit_changes(spark: SparkSession, signed: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch of rows with ``KEYS, tokens, sign`` to the totals in ``folder``.

    Returns whether it was new.
    """
    path = f"{folder}/batch={batch}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return False
    signed.groupBy(*KEYS).agg(
        F.sum("sign").cast("bigint").alias("documents"),
        F.sum(F.col("sign") * F.col("tokens")).cast("bigint").alias("tokens")).write.mode(
        "append").parquet(path)
    return True


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches.

    A batch without its success mark isn't read.  Groups without documents are left out;
    null sources and languages form groups.
    """
    finished = [mark.rsplit("/", 1)[0] for mark in matching_paths(spark, f"{folder}/*/_SUCCESS")]
    if not finished:
        return spark.createDataFrame([], TOTALS)
    return spark.read.option("basePath", folder).parquet(*finished).distinct().groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        "documents <> 0 or tokens <> 0")


def document_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of all documents, reached from an earlier state by batches of changes.

    At first a tenth of the documents have only the first half of their text.  The next
    batch, which arrives twice, revises those and deletes another tenth; the last one
    brings the deleted documents back.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer, folder = tokenizer_file("word_bpe_49k.json"), work_dir(spark, "token-totals")
    tenth = F.pmod(F.xxhash64("doc_id"), F.lit(10))
    half = F.expr("left(text, cast(length(text) / 2 as int))")
    for name, version in (("whole", docs), ("half", docs.where(tenth == 0).withColumn("text", half))):
        count_tokens(version, tokenizer).write.parquet(f"{folder}/counts/{name}")
    last = spark.read.parquet(f"{folder}/counts/whole")
    first = last.where(tenth != 0).unionByName(spark.read.parquet(f"{folder}/counts/half"))
    fewer = last.where(tenth != 1)
    for batch, signed in (("first-load", first.withColumn("sign", F.lit(1))),
                          ("revision", changes(first, fewer)), ("revision", changes(first, fewer)),
                          ("return", changes(fewer, last))):
        commit_changes(spark, signed, f"{folder}/batches", batch)
    return totals(spark, f"{folder}/batches")
