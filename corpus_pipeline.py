"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.llm.folds import held_out
from aetriage.llm.language import identify_languages, learn_languages
from aetriage.llm.near_duplicates import near_duplicate_groups
from aetriage.llm.packing import pack_documents
from aetriage.llm.tokens import tokenizer_file
from aetriage.llm.toxicity import labelled_documents, learn_toxicity, score_toxicity
from aetriage.session import work_dir

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language stays ambiguous."""
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs.select(*_COLUMNS), model).where("not ambiguous").select(
        *_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learned from ``labels``."""
    model = learn_toxicity(spark, labelled_documents(spark, docs, data_dir))
    return score_toxicity(docs.select(*_COLUMNS), model).where("predicted = 0").select(*_COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    dropped = near_duplicate_groups(spark, docs).where(~F.col("kept")).select("doc_id")
    return docs.select(*_COLUMNS).join(dropped, "doc_id", "left_anti").select(*_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all remaining text in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    root = work_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
