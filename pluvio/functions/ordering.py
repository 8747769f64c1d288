"""Pick one row per group by an explicit order, as an aggregate.

``min`` over a struct compares field by field, ascending, NULLs first. By
building the leading fields so that ascending order is the wanted order, a
"first row per group" becomes an ordinary aggregate. Unlike a window over the
group, it is partially aggregated before the shuffle, so a location holding a
large share of all rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_fields(col: Column, name: str, descending: bool = False,
                 nulls_last: bool = False) -> list[Column]:
    """Struct fields under which ascending order is the requested order.

    Descending order is supported for numbers; pass timestamps through
    ``F.unix_micros`` first.
    """
    fields = []
    if nulls_last:
        fields.append(col.isNull().alias(f"{name}__null"))
    fields.append((-col if descending else col).alias(f"{name}__key"))
    return fields


def latest_first(ts: Column, name: str) -> list[Column]:
    """Order fields for a timestamp, newest first, NULLs last."""
    return order_fields(F.unix_micros(ts), name, descending=True, nulls_last=True)


def first_by(order: list[Column], columns: list[str]) -> Column:
    """Aggregate: the columns of the row that sorts first under ``order``.

    The row's columns follow the order fields in the struct, so among rows
    equal on ``order`` the smallest by the columns, NULLs first, wins.
    """
    row = F.struct(*[F.col(c) for c in columns]).alias("row")
    return F.min(F.struct(*order, row))["row"]
