"""Text normalisation applied before any pattern matching.

Unicode NFKC folds compatibility forms (full-width digits and letters,
ligatures) to their plain form; the invisible characters that can be spliced
into a value to break a pattern are then deleted.  Cyrillic or Greek
look-alikes are separate letters in Unicode and stay as they are.
"""

from __future__ import annotations

import unicodedata
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Invisible characters deleted after NFKC: zero-width space, zero-width
# non-joiner, zero-width joiner, word joiner and byte-order mark.
ZERO_WIDTH = "​‌‍⁠﻿"


def _fold(texts: pa.Array) -> pa.Array:
    """Unicode NFKC of each string.  ASCII strings are already in that form."""
    out = [
        None if t is None else (t if t.isascii() else unicodedata.normalize("NFKC", t))
        for t in texts.to_pylist()
    ]
    return pa.array(out, type=texts.type)


@F.arrow_udf(StringType())
def nfkc(texts: pa.Array) -> pa.Array:
    """Unicode NFKC of each string, batch by batch on the executors.

    Spark has no NFKC function; this is the only per-row Python in the
    masking chain.
    """
    return _fold(texts)


# Marked as non-deterministic so that the optimizer never copies the Python step
# into a filter above it.
_nfkc_once = nfkc.asNondeterministic()


def normalize(text: Column) -> Column:
    """NFKC, then delete zero-width characters; null stays null.  Give the result
    a column of its own before using it more than once."""
    return F.translate(_nfkc_once(text), ZERO_WIDTH, "")


@F.arrow_udf(ArrayType(StringType()))
def _nfkc_each(lists: pa.Array) -> pa.Array:
    """Unicode NFKC of each string in each list."""
    flat = _fold(lists.flatten())
    sizes = [0 if n is None else n for n in lists.value_lengths().to_pylist()]
    ends = list(accumulate(sizes, initial=0))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat, mask=lists.is_null())


_nfkc_each_once = _nfkc_each.asNondeterministic()


def normalize_each(texts: Column) -> Column:
    """:func:`normalize` for an array of texts; nulls stay null."""
    return F.transform(_nfkc_each_once(texts), lambda t: F.translate(t, ZERO_WIDTH, ""))
