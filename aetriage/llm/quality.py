"""Document quality: repetition counts, and compression ratios held to bands.

Zstandard shrinks repetitive text far more than prose, and random text hardly at all.
The ratio of a whole text is compared with limits for its length, since short texts
compress less.  Fixed chunks are held to limits of their own, so a long text is also
rejected when a large part of it is repetitive while the whole still looks normal.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from aetriage.llm.shingles import Words, mix
from aetriage.llm.texts import utf8, with_columns

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, compression double, odd_chunks double, kept boolean")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_RNG = np.random.default_rng(17)
_CODES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)  # upper and lower case differ
_PLACE = _RNG.integers(1, 1 << 63, 5, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Bands:
    """Allowed ratios of raw to compressed bytes.

    ``whole`` holds (bytes from which it applies, least, most) in ascending order;
    ``chunk`` the same two limits for every chunk of ``chunk_bytes``.  A text stays while
    at most ``odd_share`` of it lies in chunks that break theirs.  The least ratios lie
    between those of prose and of random letters and digits of the same length.
    """

    whole: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 2.5), (64, 0.8, 2.6), (256, 1.2, 3.0), (512, 1.33, 3.0), (1024, 1.45, 3.5),
        (2048, 1.55, 3.5), (4096, 1.6, 4.0), (16384, 1.6, 5.0), (65536, 1.6, 6.5))
    chunk_bytes: int = 4096
    chunk: tuple[float, float] = (1.6, 4.0)
    odd_share: float = 0.25
    level: int = 3


def _repeat_words(runs: np.ndarray) -> int:
    """Words that lie in a five-word window whose hash comes up at least twice."""
    order = np.argsort(runs, kind="stable")
    equal = runs[order[1:]] == runs[order[:-1]]
    if not equal.any():
        return 0
    again = np.zeros(len(runs), bool)
    again[order[1:][equal]] = True
    again[order[:-1][equal]] = True
    covered = np.zeros(len(runs) + 5, np.int64)
    covered[:-5] += again
    covered[5:] -= again
    return int((np.cumsum(covered) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _odd_share(text: bytes, bands: Bands, pack: Callable[[bytes], bytes]) -> float:
    """Share of a text in chunks outside their limits; a shorter text has no chunks.

    What remains after the last full chunk is judged by the last ``chunk_bytes`` of the text.
    """
    size, odd = bands.chunk_bytes, 0
    if len(text) < size:
        return 0.0
    for start in range(0, len(text), size):
        stop = min(start + size, len(text))
        if not bands.chunk[0] <= size / len(pack(text[stop - size:stop])) <= bands.chunk[1]:
            odd += stop - start
    return odd / len(text)


def judge_quality(docs: DataFrame, bands: Bands = Bands(), keep: list[str] | None = None
                  ) -> DataFrame:
    """Add word and repetition counts, compression figures and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than ten words or with more than a fifth of
    the words in repeated five-word windows.  Null reads as empty and fails.  ``keep``
    names the columns to carry along (default: all).
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        raw, ends = utf8(batch.column(0))
        words = Words(raw, ends, _IS_WORD, _CODES)
        hashes, at = words.hashes(), words.at
        n = np.diff(at)
        runs = np.zeros(max(len(hashes) - 4, 0), np.uint64)
        for k in range(5):
            runs += hashes[k:k + len(runs)] * _PLACE[k]
        runs = mix(runs)

        def per_text(flags):
            total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
            return total[ends[1:]] - total[ends[:-1]]

        repeats = np.array([_repeat_words(runs[a:b - 4]) if b - a > 5 else 0
                            for a, b in zip(at[:-1], at[1:])], np.int64)
        pack = zstandard.ZstdCompressor(level=bands.level).compress
        lines, ratio, odd = [], [], []
        for start, stop in zip(ends[:-1], ends[1:]):
            text = raw[start:stop].tobytes()
            lines.append(_repeated_lines(text))
            ratio.append(len(text) / len(pack(text)) if text else 0.0)
            odd.append(_odd_share(text, bands, pack))
        ratio, odd = np.array(ratio), np.array(odd)
        limits = np.array(bands.whole)
        own = limits[np.searchsorted(limits[:, 0], np.diff(ends), "right") - 1]
        failed = (n < 10) | (100 * repeats > 20 * n)
        kept = ~failed & (ratio >= own[:, 1]) & (ratio <= own[:, 2]) & (odd <= bands.odd_share)
        return [pa.array(x) for x in (
            n.astype(np.int64), per_text(_IS_WORD[raw] & ((raw & 0xC0) != 0x80)),
            per_text(_SYMBOL[raw]), np.array(lines, np.int64), repeats, failed, ratio, odd, kept)]
    return with_columns(docs, "text", FIELDS, compute, keep=keep)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=["doc_id"])
