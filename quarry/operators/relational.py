"""DataFrame steps that several jobs share."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def drop_header_rows(df: DataFrame, header: Mapping[str, str] | None = None) -> DataFrame:
    """Remove rows equal to the header line (each column holding its own name, by default)."""
    header = header or {c: c for c in df.columns}
    is_header = F.lit(True)
    for c, label in header.items():
        is_header = is_header & F.col(c).eqNullSafe(F.lit(label))
    return df.filter(~is_header)


def filter_error_range(
    df: DataFrame, lo: float, hi: float | None = None, col: str = "abs_error"
) -> DataFrame:
    """Keep rows with ``lo <= round(col, 9)`` and, when ``hi`` is given, ``< hi``."""
    e = F.round(F.col(col), 9)
    cond = e >= F.lit(lo)
    if hi is not None:
        cond = cond & (e < F.lit(hi))
    return df.filter(cond)


def dedupe_last(df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (a column or a list, compared in order).

    Rows are dealt by key first: ``max_by`` over a struct has to sort its rows, and this way it does
    so once, where they meet, and not before the shuffle as well.
    """
    keys = _cols(keys)
    order_cols = _cols(order)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    picked = df.repartition(*keys).groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("__last"))
    return picked.select(*keys, *[F.col(f"__last.{c}").alias(c) for c in rest])


def hash_rank_key(id_col: str, seed: int) -> Column:
    """Lowercase hex MD5 of the seed's decimal digits followed by the id's text."""
    return F.md5(F.concat(F.lit(str(seed)), F.col(id_col).cast("string")))
