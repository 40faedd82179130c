"""Sort orders shared by deduplication and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schema import SURVIVOR_PRIORITY

_ORDERABLE = (T.AtomicType,)


def survivor_order(schema: T.StructType, keys, priority=SURVIVOR_PRIORITY) -> list[Column]:
    """Order that puts the surviving row of a key first.

    The priority columns rank largest first with NULLs last (NaN counts as the
    largest value, as Spark orders doubles); every other orderable column then
    breaks ties ascending in table order, NULLs last. Rows equal in all of
    these are identical in every orderable column, so the survivor does not
    depend on how the input is split or ordered.
    """
    keyset = set(keys)
    order = [F.col(c).desc_nulls_last() for c in priority if c in schema.fieldNames()]
    for fld in schema.fields:
        if fld.name in keyset or fld.name in priority:
            continue
        if isinstance(fld.dataType, _ORDERABLE):
            order.append(F.col(fld.name).asc_nulls_last())
    return order
