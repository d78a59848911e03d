"""Toxicity scores: boosted trees over dense text features, with isotonic calibration.

The lexicon is learned: beginnings of words (and whole words) that come up far more
often in toxic texts than in others, so inflected and compounded insults count too.
A few digits and signs read as the letters they stand in for (``1d1ot``).  Each text
becomes one row of densities and rates, from which Spark's gradient-boosted trees give
a margin, and isotonic regression on other rows turns margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.llm.folds import bounded_sample, held_out
from aetriage.llm.shingles import Words
from aetriage.llm.texts import utf8, with_columns
from aetriage.session import work_dir

#: Pronouns that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr",
                 "euch", "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "tú", "ti",
                 "usted", "ustedes", "vosotros")

#: Signs and digits written for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

FEATURES = ("words", "strong_density", "weak_density", "strong_count", "top_weight",
            "near_reader", "capitals", "exclamations", "questions", "punctuation", "obfuscation")

_ROW = "__row"
_PREFIXES = (3, 4, 5, 6, 7, 8, None)
_STRONG = 3.0  # log odds
_NEAR = 5  # words

_lower = np.arange(256)
_lower[65:91] += 32
_is_letter = np.zeros(256, bool)
_is_letter[97:123] = _is_letter[65:91] = _is_letter[128:] = True
_stand_in = np.zeros(256, bool)
_stand_in[[ord(c) for c in STAND_INS]] = True
_read_as = _lower.copy()
_read_as[[ord(c) for c in STAND_INS]] = [ord(c) for c in STAND_INS.values()]
_CODES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)[_read_as]


def _words(raw: np.ndarray, ends: np.ndarray) -> Words:
    return Words(raw, ends, _is_letter | _stand_in, _CODES)


def _stems(words: Words) -> list[np.ndarray]:
    """Hashes of every word's beginnings, one array per length; the last is of whole words."""
    return [words.hashes(n) for n in _PREFIXES]


def _reader_words() -> np.ndarray:
    raw = " ".join(SECOND_PERSON).encode()
    return np.sort(_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)])).hashes())


def _among(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return at, (table[at] == values if len(table) else np.zeros(len(values), bool))


def features(texts: pa.Array, stems: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; ``stems`` are sorted, with their log odds."""
    raw, ends = utf8(texts)
    words = _words(raw, ends)
    weight = np.zeros(len(words.starts))
    for own in _stems(words):
        at, there = _among(own, stems)
        if there.any():
            weight[there] = np.maximum(weight[there], weights[at[there]])
    strong, weak = weight >= _STRONG, (weight > 0) & (weight < _STRONG)
    _, reader = _among(words.hashes(), _reader_words())

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return (total[at[1:]] - total[at[:-1]]).astype(float)

    addressed = np.concatenate(([0], np.cumsum(reader)))
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(words.at))
    index = np.arange(len(weight))
    near = addressed[np.minimum(index + _NEAR + 1, words.at[1:][owner])] > addressed[
        np.maximum(index - _NEAR, words.at[:-1][owner])]
    letters = _is_letter[raw]
    hidden = np.zeros(len(raw), bool)
    hidden[1:-1] = _stand_in[raw[1:-1]] & letters[:-2] & letters[2:]
    borders = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(raw))]
    hidden[borders] = hidden[borders - 1] = False
    count, size = np.diff(words.at), np.maximum(np.diff(ends), 1)
    top = np.zeros(len(count))
    np.maximum.at(top, owner, weight)
    hits = per_text(strong, words.at)
    return np.column_stack([
        np.log1p(count), 1000 * hits / np.maximum(count, 1),
        1000 * per_text(weak, words.at) / np.maximum(count, 1), np.log1p(hits), top,
        per_text(strong & near, words.at) / np.maximum(hits, 1),
        per_text((raw >= 65) & (raw < 91), ends) / np.maximum(per_text(letters, ends), 1),
        1000 * per_text(raw == ord("!"), ends) / size, 1000 * per_text(raw == ord("?"), ends) / size,
        per_text((raw > 32) & (raw < 128) & ~letters & ~((raw >= 48) & (raw < 58)), ends) / size,
        1000 * per_text(hidden, ends) / np.maximum(count, 1)])


@dataclass(frozen=True)
class ToxicityModel:
    """``prior`` answers alone when the training rows hold only one class."""

    stems: np.ndarray
    weights: np.ndarray
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def _log_odds(toxic, toxic_texts, clean, clean_texts):
    return (np.log((toxic + 0.5) / (toxic_texts + 1)) - np.log((clean + 0.5) / (clean_texts + 1)))


def learn_toxicity(spark: SparkSession, labelled: DataFrame, sample_rows: int = 12000,
                   folds: int = 4) -> ToxicityModel:
    """Fit on a sample of about ``sample_rows`` rows with ``doc_id, text, toxic`` (0 or 1).

    A training row is described by the lexicon of the other ``folds``, so that trees
    do not take words that only its own text made toxic for insults.  A fifth of the
    rows calibrates.  The driver gets stems of toxic texts, whose number the sample
    bounds, never texts.
    """
    path = f"{work_dir(spark, 'toxicity')}/sample"
    rows = bounded_sample(labelled.where("toxic in (0, 1)"), "doc_id", sample_rows).select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"),
        F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(folds)).cast("int").alias("fold"),
        F.pmod(F.xxhash64("doc_id", F.lit("use")), F.lit(5)).cast("int").alias("use"))
    rows.write.parquet(path)
    rows = spark.read.parquet(path)

    texts = np.zeros((folds, 2))
    for r in rows.groupBy("fold", "toxic").count().collect():
        texts[r["fold"], r["toxic"]] = r["count"]
    totals = texts.sum(0)
    if not totals.all():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(totals[1] > 0))

    def count(batches):
        for batch in batches:
            words = _words(*utf8(batch.column(0)))
            stems = _stems(words)
            fold, toxic = (batch.column(k).to_numpy() for k in (2, 1))
            group = fold * 2 + toxic
            found: dict[int, list[np.ndarray]] = {}
            for k, (start, stop) in enumerate(zip(words.at[:-1], words.at[1:])):
                own = np.unique(np.concatenate([s[start:stop] for s in stems]))
                found.setdefault(group[k], []).append(own)
            for k, own in found.items():
                stem, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stem.view(np.int64)), pa.array(np.full(len(stem), k, np.int32)),
                     pa.array(n)], ["stem", "part", "n"])

    parts = [F.sum(F.when(F.col("part") == k, F.col("n")).otherwise(0)).alias(f"n{k}")
             for k in range(2 * folds)]
    toxic = sum(F.col(f"n{2 * k + 1}") for k in range(folds))
    clean = sum(F.col(f"n{2 * k}") for k in range(folds))
    # At least three toxic texts, and three times the share of the clean ones.
    table = rows.select("text", "toxic", "fold").mapInArrow(
        count, "stem long, part int, n long").groupBy("stem").agg(*parts).where(
        (toxic >= 3) & (toxic * float(totals[0]) > 3 * clean * float(totals[1]))).toPandas()
    table["stem"] = table["stem"].to_numpy().view(np.uint64)
    table = table.sort_values("stem")
    stems = table["stem"].to_numpy()
    counts = table[[f"n{k}" for k in range(2 * folds)]].to_numpy(float).reshape(-1, folds, 2)

    def lexicon(without: int | None) -> tuple[np.ndarray, np.ndarray]:
        own, size = counts.sum(1), totals
        if without is not None:
            own, size = own - counts[:, without], totals - texts[without]
        odds = _log_odds(own[:, 1], size[1], own[:, 0], size[0])
        keep = (own[:, 1] >= 3) & (odds > 1)
        return stems[keep], odds[keep]

    lexicons = [lexicon(k) for k in range(folds)]

    def describe(batches):
        for batch in batches:
            fold = batch.column(2).to_numpy()
            for k in np.unique(fold):
                own = batch.filter(pa.array(fold == k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(features(own.column(0), *lexicons[k])),
                              pa.list_(pa.float64())), own.column(1), own.column(3)],
                    [_ROW, "toxic", "use"])

    described = rows.select("text", "toxic", "fold", "use").mapInArrow(
        describe, f"{_ROW} array<double>, toxic int, use int").coalesce(4)
    described.write.parquet(f"{path}-features")
    described = spark.read.parquet(f"{path}-features")
    learn, tune = described.where("use > 0"), described.where("use = 0")
    stems, weights = lexicon(None)
    prior = float(totals[1] / totals.sum())
    if learn.select("toxic").distinct().count() < 2 or tune.isEmpty():
        return ToxicityModel(stems, weights, prior)
    trees = GBTClassifier(
        labelCol="toxic", featuresCol="__features", predictionCol="__class", maxIter=20, maxDepth=3,
        stepSize=0.3, maxBins=64, seed=3).fit(
        learn.withColumn("__features", array_to_vector(_ROW)))
    trees.setRawPredictionCol("__raw").setProbabilityCol("")
    calibration = IsotonicRegression(
        labelCol="toxic", featuresCol="__margin", predictionCol="__chance").fit(
        _margins(trees, tune).withColumn("toxic", F.col("toxic").cast("double")))
    return ToxicityModel(stems, weights, prior, trees, calibration)


def _margins(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Replace the feature row by the trees' log odds."""
    return trees.transform(rows.withColumn("__features", array_to_vector(_ROW))).withColumn(
        "__margin", vector_to_array("__raw")[1]).drop(_ROW, "__features", "__raw", "__class")


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None
                   ) -> DataFrame:
    """Add ``score`` and ``predicted`` to every row; null and empty texts get them too.

    The score is the calibrated probability, moved by at most a hundredth towards the
    trees' own one, so that texts on one step of the calibration keep their order.
    ``keep`` names the columns to carry along (default: all); those called ``score``
    or ``predicted`` are replaced.
    """
    names = [c for c in keep or docs.columns if c.lower() not in ("score", "predicted")]
    if model.trees is None:
        return docs.select(*names, F.lit(model.prior).alias("score"),
                           F.lit(int(model.prior >= 0.5)).alias("predicted"))
    stems, weights = model.stems, model.weights

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(list(features(batch.column(0), stems, weights)),
                         pa.list_(pa.float64()))]

    rows = with_columns(docs, "text", f"{_ROW} array<double>", compute, keep=names)
    scored = model.calibration.transform(_margins(model.trees, rows))
    own = 1 / (1 + F.exp(-2 * F.col("__margin")))
    return scored.withColumn("score", 0.99 * F.col("__chance") + 0.01 * own).select(
        *names, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def labelled_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, text, toxic`` of the labelled training documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    return docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth never takes part in training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_toxicity(spark, labelled_documents(spark, docs, data_dir))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
