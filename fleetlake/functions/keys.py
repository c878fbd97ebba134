"""Helpers for row identity: blank types, NULL-safe and plain key matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blank_as_null(c: str | Column) -> Column:
    """An empty string becomes NULL; every other value is kept exactly.

    Partitioned Parquet stores an empty partition value in the folder for
    missing values, so a stored empty type reads back as NULL.  Applying this
    before comparing makes in-memory rows agree with stored ones.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def one_spelling(c: str | Column) -> Column:
    """Lower case, without spaces, tabs and line breaks at the ends; NULL if
    nothing is left."""
    return blank_as_null(F.lower(F.trim(F.col(c) if isinstance(c, str) else c, F.lit(" \t\n\r"))))


def key_condition(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  null_safe: bool) -> Column:
    """Equality of ``keys`` between two frames, plain (NULL matches nothing)
    or NULL-safe (NULL matches NULL).  NaN equals NaN either way in Spark."""
    conds = [(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k])
             for k in keys]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
              null_safe: bool) -> DataFrame:
    """Rows of ``left`` with no ``right`` row equal on ``keys``.

    With plain equality a left row holding a NULL key never matches, which is
    exactly ``LEFT JOIN ... WHERE right.key IS NULL`` written as an anti-join
    (Spark keeps the outer-join form as a full outer plan, the anti-join is a
    single hash or sort-merge anti join).
    """
    r = right.select(*keys)
    if not null_safe:
        return left.join(r, on=list(keys), how="left_anti")
    r = r.select(*[F.col(k).alias(f"__r_{k}") for k in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, on=cond, how="left_anti")
