"""Scalar column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: str | Column) -> Column:
    """Upper-case the first character of every space-separated word and
    lower-case the rest; blanks and NULL are kept as they are.

    ``'jean-luc o'hara'`` becomes ``'Jean-luc O'hara'`` and ``' british '``
    becomes ``' British '``: only the space character starts a new word.
    """
    return F.initcap(_col(c))


def join_name(*parts: str | Column) -> Column:
    """Join name parts with one space, skipping NULL parts; all NULL gives ''."""
    return F.concat_ws(" ", *[_col(p) for p in parts])


def flag_win(position: str | Column) -> Column:
    """True for first place; NULL when the place is NULL."""
    return _col(position) == F.lit(1)


def flag_podium(position: str | Column) -> Column:
    """True for places 1 to 3; NULL when the place is NULL."""
    return _col(position).between(1, 3)


def flag_points(points: str | Column) -> Column:
    """True for a positive points score; NULL when points are NULL."""
    return _col(points) > F.lit(0)


def sum_points(points: str | Column) -> Column:
    """Sum of points as a double that doesn't depend on the order of the rows.

    Doubles added in another order can differ in the last digit, which would
    part equal scores; the sum is therefore taken in decimals.
    """
    return F.sum(_col(points).cast("double").cast("decimal(28,12)")).cast("double")


def season_number(season: str | Column) -> Column:
    """Read a text season as an integer, ignoring surrounding blanks.

    Unreadable text gives NULL instead of failing the query under ANSI mode.
    """
    # try_cast keeps ANSI mode from raising on text such as 'unknown'.
    return F.trim(_col(season)).try_cast("int")


def key_text(*parts: str | Column) -> Column:
    """Render a key as text: parts joined by '|', a NULL part written as \\N."""
    return F.concat_ws(
        "|", *[F.coalesce(_col(p).cast("string"), F.lit("\\N")) for p in parts]
    )
