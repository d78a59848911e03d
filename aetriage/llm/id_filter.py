"""A fixed-size filter of document ids that every task can hold."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB, whatever the number of ids.
BITS = 1 << 26
_PAGE = 1 << 15


def place(node: str) -> Column:
    """The bit (from 1) that stands for an id."""
    return F.pmod(F.xxhash64(node), F.lit(BITS)) + 1


def id_filter(ids: DataFrame, node: str) -> Callable[[np.ndarray], np.ndarray]:
    """A test that is true for every id of ``ids``, given by its ``place``.

    It spares a join the rows nobody asks for before they are shuffled.  Other ids
    may pass too, more of them the fuller the filter is, so the join stays.
    """
    pages = ids.select(place(node).alias("at")).groupBy(
        F.bitmap_bucket_number("at").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    bits = np.zeros(BITS // 8, np.uint8)
    for page, own in pages.toLocalIterator():
        bits[(page - 1) * _PAGE // 8:page * _PAGE // 8] = np.frombuffer(own, np.uint8)

    def passes(places: np.ndarray) -> np.ndarray:
        at = places - 1
        return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
    return passes
