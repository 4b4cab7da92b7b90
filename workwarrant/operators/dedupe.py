"""One row per key with a deterministic survivor.

Implemented as a grouped ``min`` over a struct ``(sort key, payload)`` rather
than ``row_number`` over a window: the aggregate combines map-side, so a key
(or a group of exact copies) holding a large share of the rows is reduced in
every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Order:
    """One sort term: column, direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_first: bool = False


def _negated(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return -F.unix_micros(col)
    if isinstance(dtype, T.NumericType):
        return -col
    raise TypeError(f"descending order on {dtype} is not supported")


def sort_struct(df: DataFrame, order: list[Order]) -> Column:
    """A struct whose natural ascending order is the requested order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, term in enumerate(order):
        col = F.col(term.column)
        # flag first so NULLs sort where asked, then the (possibly negated) value
        flag = col.isNotNull() if term.nulls_first else col.isNull()
        value = _negated(col, types[term.column]) if term.descending else col
        fields.append(flag.alias(f"n{i}"))
        fields.append(value.alias(f"v{i}"))
    return F.struct(*fields)


def first_per_key(df: DataFrame, keys: list[str], order: list[Order], columns: list[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row that sorts first by ``order``.

    Rows tied on every order term are broken by the remaining columns in
    ascending binary order with NULLs last, so the survivor never depends on
    input order.  With ``columns`` only the keys and these are returned, and sort
    terms behind the last of them, which cannot change their values, are not moved.
    """
    nested = (T.ArrayType, T.MapType, T.StructType, T.BinaryType)
    ordered = {term.column for term in order}
    terms = list(order) + [
        Order(f.name)
        for f in df.schema.fields
        if f.name not in keys and f.name not in ordered and not isinstance(f.dataType, nested)
    ]
    rest = [c for c in df.columns if c not in keys and (columns is None or c in columns)]
    place = {term.column: i for i, term in enumerate(terms)}
    if all(c in place for c in rest):
        terms = terms[: max([place[c] + 1 for c in rest], default=0)]
    # ascending terms hold the value itself; all others are carried beside the sort key
    in_key = {term.column: f"_m.k.v{i}" for i, term in enumerate(terms) if not term.descending}
    beside = [F.col(c) for c in rest if c not in in_key]
    packed = F.struct(sort_struct(df, terms).alias("k"), *([F.struct(*beside).alias("v")] if beside else []))
    kept = df.groupBy(*keys).agg(F.min(packed).alias("_m")) if rest else df.select(*keys).distinct()
    values = [F.col(in_key.get(c, f"_m.v.{c}")).alias(c) for c in rest]
    return kept.select(*keys, *values).select(*[c for c in df.columns if c in keys or c in rest])
