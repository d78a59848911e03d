"""Texts inside Arrow batches: bounded slices and their raw UTF-8 bytes.

Spark hands a Python task its rows as Arrow record batches.  Text operators here
work on the batch's byte buffer with numpy instead of on one string at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

#: The same rule as a pattern over characters.
WORD = r"[^\x20\x09-\x0D]+"


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts back to back, and where each begins and ends.

    A null reads as an empty text.
    """
    column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20
           ) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about ``max_bytes`` together.

    A longer text comes alone and whole.
    """
    _, ends = utf8(batch.column(batch.schema.get_field_index(column)))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def with_columns(docs: DataFrame, text: str, fields: str,
                 compute: Callable[[pa.RecordBatch], list[pa.Array]],
                 helpers: dict[str, Column] | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Add columns that are computed from a text column, without a shuffle.

    ``compute`` gets bounded runs of rows that hold the text column first, then the
    ``helpers``.  ``keep`` lists the columns to carry along (default: all).  One that
    has the name of a new column is replaced.
    """
    added = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in taken
            and (keep is None or f.name in keep)]
    columns = [F.col(f"`{f.name}`") for f in kept]
    own = [F.col(text).cast("string").alias("__text")] if all(
        f.name != text or f.dataType.typeName() != "string" for f in kept) else []
    own += [c.alias(f"__{name}") for name, c in (helpers or {}).items()]
    frame = docs.select(*columns, *own)
    names = frame.columns
    read = names.index("__text" if "__text" in names else text)
    used = [read] + [k for k in range(len(kept), len(names)) if k != read]

    def run(batches):
        for whole in batches:
            for batch in slices(whole, names[read]):
                new = compute(pa.RecordBatch.from_arrays(
                    [batch.column(k) for k in used], [names[k] for k in used]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(k) for k in range(len(kept))] + new,
                    [f.name for f in kept] + added.names)
    return frame.mapInArrow(run, StructType([*kept, *added]))


def texts_of(column: pa.Array) -> Iterator[str]:
    """Each text as a string; a null reads as empty."""
    for value in column:
        yield value.as_py() or ""
