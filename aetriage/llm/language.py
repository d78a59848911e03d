"""Language identification by error-correcting output codes.

Every language gets a codeword of bits.  For each bit a naive Bayes classifier over
byte trigrams of words tells languages with a 1 from those with a 0.  A text's
language is the one whose codeword has the smallest loss against the margins of all
bits, each weighted by how often its classifier was right for that language.  A text
whose second codeword is nearly as close is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aetriage.llm.folds import held_out, sample_by_class
from aetriage.llm.texts import slices, utf8, with_columns

UNDETERMINED = "und"
TRIGRAMS = 1 << 14  # hashed
RUN = 1 << 15  # trigrams whose weights are held at once, however long the texts are

_LETTER = np.zeros(256, np.uint32)  # 0 separates words
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language.

    Up to five languages get every way to split them in two.  More get random
    splits, of which the draw with the largest least distance is used.  Every bit splits.
    """
    if languages <= 5:
        splits = range(1, 1 << max(languages - 1, 0))
        return np.array([[1 - 2 * (s >> k & 1) for s in splits] for k in range(languages)],
                        np.float32).reshape(languages, len(splits))
    rng, best, widest = np.random.default_rng(11), None, -1
    length = int(np.ceil(10 * np.log2(languages)))
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.float32), (languages, length))
        while len(same := np.flatnonzero((code == code[0]).all(0))):
            code[:, same] = rng.choice(np.array([-1, 1], np.float32), (languages, len(same)))
        products = code @ code.T - 2 * length * np.eye(languages)
        if length - products.max() > widest:
            best, widest = code, length - products.max()
    return best


def _trigrams(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around every letter, and where those of each text begin."""
    padded = np.zeros(len(raw) + 2, np.uint32)
    padded[1:-1] = _LETTER[raw]
    before, after = padded[:-2].copy(), padded[2:].copy()
    inner = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(raw))]
    before[inner] = 0
    after[inner - 1] = 0
    at = np.flatnonzero(padded[1:-1])
    grams = before[at] | padded[1:-1][at] << np.uint32(8) | after[at] << np.uint32(16)
    return (grams * np.uint32(2654435761)) >> np.uint32(18), np.searchsorted(at, ends)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: log odds of each trigram for each bit; ``trust``: per language and bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text and bit the log odds over the root of the trigram count; the counts."""
        grams, at = _trigrams(*utf8(texts))
        totals = np.zeros((len(texts), self.weights.shape[1]))
        for start in range(0, len(grams), RUN):
            own = grams[start:start + RUN]
            sums = np.zeros((len(own) + 1, self.weights.shape[1]))
            np.cumsum(self.weights[own], axis=0, out=sums[1:])
            first = np.searchsorted(at, start, "right") - 1
            last = np.searchsorted(at, start + len(own), "left")
            totals[first:last] += np.diff(sums[np.clip(at[first:last + 1] - start, 0, len(own))],
                                          axis=0)
        counts = np.diff(at)
        return totals / np.sqrt(np.maximum(counts, 1))[:, None], counts

    def decode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the nearest codeword, its probability, and the lead over the next."""
        margins, _ = self.margins(texts)
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None])
        loss = (loss * self.trust[None]).sum(2)
        loss -= loss.min(1, keepdims=True)
        chances = np.exp(-np.minimum(loss, 700))
        chances /= chances.sum(1, keepdims=True)
        ranked = np.sort(chances, 1)
        lead = ranked[:, -1] - (ranked[:, -2] if ranked.shape[1] > 1 else 0)
        return chances.argmax(1), ranked[:, -1], lead


def learn_languages(docs: DataFrame, sample_rows: int = 8000) -> LanguageModel:
    """Fit on a sample of about ``sample_rows`` rows with ``text`` and ``lang``, of which
    every language gets an equal part or all that it has.

    Only trigram counts per language reach the driver.
    """
    rows = sample_by_class(docs.where("text is not null").withColumn(
        "lang", F.col("lang").cast("string")), "lang", "doc_id", sample_rows).select("text", "lang")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in (part for whole in batches for part in slices(whole, "text")):
            grams, at = _trigrams(*utf8(batch.column(0)))
            for lang, start, stop in zip(batch.column(1).to_pylist(), at[:-1], at[1:]):
                own = totals.setdefault(lang, np.zeros(TRIGRAMS, np.int64))
                own += np.bincount(grams[start:stop], minlength=TRIGRAMS)
        for lang, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                ["lang", "gram", "n"])

    found = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(set(found["lang"])))
    counts = np.zeros((len(languages), TRIGRAMS))
    counts[[languages.index(x) for x in found["lang"]], found["gram"].to_numpy(int)] = found["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((TRIGRAMS, code.shape[1]), np.float32)
    for k, bit in enumerate(code.T):
        weights[:, k] = np.log(shares[bit > 0].mean(0)) - np.log(shares[bit < 0].mean(0))
    blank = LanguageModel(languages, code, weights, np.ones_like(code))

    def judge(batches):
        right = np.zeros(code.shape)
        seen = np.zeros(len(languages))
        for batch in (part for whole in batches for part in slices(whole, "text")):
            lang = np.array([languages.index(x) for x in batch.column(1).to_pylist()], int)
            np.add.at(right, lang, blank.margins(batch.column(0))[0] * code[lang] > 0)
            np.add.at(seen, lang, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(languages, pa.string()), pa.array(right.tolist(), pa.list_(pa.float64())),
             pa.array(seen)], ["lang", "bits", "n"])

    if code.size:
        judged = rows.mapInArrow(judge, "lang string, bits array<double>, n double").select(
            "lang", "n", F.posexplode("bits")).groupBy("lang", "pos").agg(
            (F.sum("col") / F.sum("n")).alias("share")).toPandas()
        trust = np.ones_like(code)
        trust[[languages.index(x) for x in judged["lang"]], judged["pos"]] = judged["share"]
        trust /= np.maximum(trust.mean(1, keepdims=True), 1e-9)
        return LanguageModel(languages, code, weights, trust)
    return blank


def identify_languages(docs: DataFrame, model: LanguageModel, least_lead: float = 0.2,
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` to ``docs``.

    Texts that are null or hold no letter are ``und`` with score 0, as is everything
    when the model knows no language.  ``ambiguous`` marks those and texts whose best
    language leads the next by less than ``least_lead``.  ``keep`` names the columns to
    carry along (default: all).
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        letters = batch.column(1).to_numpy(zero_copy_only=False)
        if not model.languages:
            letters = np.zeros(len(letters), bool)
            best, score, lead = letters.astype(int), letters.astype(float), letters.astype(float)
        else:
            best, score, lead = model.decode(batch.column(0))
        names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, letters)]
        return [pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)),
                pa.array(~letters | (lead < least_lead))]
    return with_columns(docs, "text", "lang_pred string, score double, ambiguous boolean",
                        compute, {"letters": F.coalesce(F.col("text").rlike(r"\p{L}"),
                                                        F.lit(False))}, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth never takes part in training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    return identify_languages(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
