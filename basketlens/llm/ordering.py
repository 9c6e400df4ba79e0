"""Running totals over a global order, without bringing all rows to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.operators.staging import materialize


def running_total(rows: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over all rows that come before, by ``order``.

    Rows are range-partitioned and stored; each partition sums on its own, and the totals of
    the partitions before it (one number per partition, so safe to broadcast) are added.
    ``order`` should tell all rows apart; rows that tie come in any one order.
    """
    part, inside, before = f"_{name}_part", f"_{name}_inside", f"_{name}_before"
    stored = materialize(rows.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), name)
    up_to_here = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts_before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = (stored.groupBy(part).agg(F.sum(amount).alias(inside))
             .select(part, F.coalesce(F.sum(inside).over(parts_before), F.lit(0)).alias(before)))
    return (stored.withColumn(inside, F.coalesce(F.sum(amount).over(up_to_here), F.lit(0)))
            .join(F.broadcast(bases), part)
            .withColumn(name, F.col(inside) + F.col(before))
            .drop(part, inside, before))
