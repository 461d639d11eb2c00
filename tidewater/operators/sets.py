"""Set operations with multiset semantics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def subtract_all_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Remove every left row whose tuple occurs on the right; keep duplicates of the rest.

    ``DataFrame.subtract`` would also deduplicate the survivors and ``exceptAll``
    removes only one copy per match, so neither fits. This is a left anti join on
    all columns with NULL-safe equality. The right side is reduced to its distinct
    tuples first, which shrinks the shuffle when it holds many copies.
    """
    cols = left.columns
    r = right.select(*cols).distinct()
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[c]) for c in cols])
    return left.join(r, cond, "left_anti")
