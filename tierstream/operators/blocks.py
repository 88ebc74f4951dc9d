"""Running values along an order, computed block by block.

``f(...) over (partition by key order by x)`` sorts all rows of a key in one
task, and one agency, node or log may hold a third of all rows. Here the rows
of a key are cut into blocks along the order. Each block is totalled, running
values over the small table of blocks tell what every block starts from, and a
window inside each block adds the rest. Any number of tasks share one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FUNCTIONS = {"sum": F.sum, "min": F.min, "max": F.max}


def _joined(how: str, kind: T.DataType, a: Column, b: Column) -> Column:
    if how == "min":
        return F.least(a, b)
    if how == "max":
        return F.greatest(a, b)
    if isinstance(kind, T.DecimalType):
        # One digit less on each side, so that the sum keeps the scale.
        narrow = f"decimal(37,{kind.scale})"
        a, b = a.cast(narrow), b.cast(narrow)
    return F.coalesce(a + b, a, b, F.lit(0).cast(kind))


def running_values(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    values: dict[str, tuple[str, Column | str]],
    width: int,
    strict: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Add for each entry of ``values`` its sum, min or max over the rows of the same ``by`` up to this one.

    ``values`` maps each new column to ``("sum" | "min" | "max", column)``; the
    columns are worked out where they are summed and not stored. Rows with the same
    ``order`` count as one another's past, or with ``strict`` do not. With ``backwards``, the values run from the greatest ``order`` down.
    ``order`` is a bigint and ``width`` the length of a block in its units.
    Without a value, sums are 0, and min and max null. Sums should be over exact
    types, so that the result doesn't depend on how the rows are cut. The ``by``
    columns hold no nulls.
    """
    place = -F.col(order) if backwards else F.col(order)
    # Read twice, by the blocks and by the rows: computed once and kept in the shared folder.
    base = df.withColumn("_block", place - F.pmod(place, F.lit(width))).checkpoint()
    keys = [*by, "_block"]
    blocks = base.groupBy(*keys).agg(*[_FUNCTIONS[how](c).alias(f"_total_{n}") for n, (how, c) in values.items()])
    earlier = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(*keys, *[_FUNCTIONS[how](f"_total_{n}").over(earlier).alias(f"_start_{n}") for n, (how, _) in values.items()])
    inside = Window.partitionBy(*keys).orderBy(place).rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    # Rows move to their blocks before the values are computed, so the shuffle carries the columns of df alone.
    rows = base.repartition(*keys).withColumns({f"_inside_{n}": _FUNCTIONS[how](c).over(inside) for n, (how, c) in values.items()})
    # Blocks and rows both grow with the input, and a checkpoint's size is easily underestimated, so neither may be
    # broadcast. The window leaves the rows in the order of the merge, which saves a second sort.
    rows = rows.join(starts.hint("merge"), keys)
    return rows.select(
        *df.columns,
        *[_joined(how, rows.schema[f"_inside_{n}"].dataType, F.col(f"_start_{n}"), F.col(f"_inside_{n}")).alias(n) for n, (how, _) in values.items()],
    )


def ranked_totals(df: DataFrame, order: Sequence[Column], totals: Sequence[str]) -> DataFrame:
    """Running sums over the whole table in ``order``, without one window over all rows.

    Adds ``<name>_upto``, the sum of each of ``totals`` up to and including the
    row, and ``<name>_all``, its sum over all rows. Rows are partitioned by
    ranges of ``order``, which has no ties; the partitions' sums, one row each,
    are broadcast.
    """
    # Range boundaries come from a sample, so the partitions are kept as they were first cut.
    placed = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("_part").agg(*[F.sum(c).alias(f"_total_{c}") for c in totals])
    everything = Window.partitionBy(F.lit(0))
    earlier = everything.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "_part",
        *[F.sum(f"_total_{c}").over(earlier).alias(f"_start_{c}") for c in totals],
        *[F.sum(f"_total_{c}").over(everything).alias(f"{c}_all") for c in totals],
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = placed.join(F.broadcast(starts), "_part").withColumns({f"_inside_{c}": F.sum(c).over(inside) for c in totals})
    upto = {c: _joined("sum", rows.schema[f"_inside_{c}"].dataType, F.col(f"_start_{c}"), F.col(f"_inside_{c}")) for c in totals}
    return rows.select(*df.columns, *[c.alias(f"{n}_upto") for n, c in upto.items()], *[f"{n}_all" for n in totals])
