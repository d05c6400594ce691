"""Helpers for struct columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as sf


def unpack_once(struct: Column) -> Column:
    """Expand a struct into columns, evaluating the full struct once per row.

    The generator acts as a barrier to predicate pushdown and column pruning. With a plain projection,
    Spark would inline the entire expression into every downstream filter on one of its fields.
    """
    return sf.inline(sf.array(struct))
