"""Places of all rows in one order, without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def with_places(table: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``table``, written in ``order``, with every row's place in it from 0 as column ``name``.

    Rows are dealt to ranges and sorted there; what a range lacks is the number of rows in those
    before it.  Rows that tie get different places, which stay as they were written.
    """
    partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = table.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    written = materialize(ranges.withColumn(name, F.monotonically_increasing_id()), "ordered")
    # The upper bits of that number are the range, the lower 33 the row's place in it.
    part = F.shiftright(name, 33)
    sizes = written.groupBy(part.alias("part_of_places")).agg(F.count(F.lit(1)).alias("rows_of_part"))
    before = F.coalesce(F.sum("rows_of_part").over(Window.orderBy("part_of_places").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("part_of_places", before.alias("rows_before"))
    place = F.col(name).bitwiseAND(F.lit((1 << 33) - 1)) + F.col("rows_before")
    return written.join(F.broadcast(offsets), part == F.col("part_of_places")).select(
        *[c for c in written.columns if c != name], place.alias(name)
    )
