"""Training rows for classifiers: a fixed held-out fifth and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SHARES = 1 << 30


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from all training: a fifth, by CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def sample_by_class(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows that carry a label, chosen by a hash of ``key``.

    Every label gets an equal part, or all of its rows if there are fewer.  Labels are
    few: their counts are kept by the driver.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = dict(rows.groupBy(label).count().collect())
    if not counts:
        return rows
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (
        name, int(min(1.0, size / len(counts) / n) * _SHARES))])
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_SHARES)) < shares[F.col(label)])


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``; all of them if there are fewer."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_SHARES))
                      < int(share * _SHARES))
