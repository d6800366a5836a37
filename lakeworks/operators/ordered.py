"""Whole-table ordered operators without a single-partition window.

A window ``ORDER BY`` with no ``PARTITION BY`` moves every row into one task.
These operators instead use Spark's range partitioning:

1. ``repartitionByRange`` cuts the global order into contiguous ranges (Spark
   samples the key and finds each row's range by binary search, so any
   number of ranges is cheap; ties on the leading column are split by the
   following ones, so one hot date does not make one hot range), and
   ``sortWithinPartitions`` orders each range.
2. ``monotonically_increasing_id`` then records, for every row, its range
   and its position inside it, in generated code and without a window.
3. The numbered rows are checkpointed once to the shared checkpoint folder,
   so the range sizes and the final rows come from the same materialised
   data; the sizes are prefix-summed over the bounded list of ranges and
   broadcast back, turning positions into gap-free ordinals.
4. A trailing sum over ``rows`` rows works through each range where it lies.
   All that a range needs from elsewhere are the last ``rows - 1`` values before
   it, which are broadcast: a few numbers for each range.

Ascending order, nulls last, is used for every sort column.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.session import shared_root

# monotonically_increasing_id() keeps the partition index above bit 33.
POSITION_BITS = 33


def _ordered(order_cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order_cols]


def _part() -> Column:
    return F.shiftright("_id", POSITION_BITS).alias("_part")


def _position() -> Column:
    return F.col("_id").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))


def _ranged(df: DataFrame, order_cols: list[str], ranges: int | None) -> tuple[DataFrame, DataFrame]:
    """The rows in contiguous sorted ranges, with ``_id``; and per range ``_part`` the rows before it, ``_offset``."""
    spark = df.sparkSession
    shared_root(spark)
    parts = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(parts, *_ordered(order_cols))
              .sortWithinPartitions(*_ordered(order_cols))
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy(_part()).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", "_size",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    return tagged, offsets


def ordinals(df: DataFrame, order_cols: list[str], name: str = "ordinal", ranges: int | None = None) -> DataFrame:
    """Number rows 1..n without gaps in the given order (ties numbered consecutively)."""
    tagged, offsets = _ranged(df, order_cols, ranges)
    return (
        tagged.withColumn("_part", _part())
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + _position() + 1).cast("bigint"))
        .drop("_part", "_offset", "_size", "_id")
    )


def _borders(tagged: DataFrame, offsets: DataFrame, rows: int) -> DataFrame:
    """``_before``: the last ``rows - 1`` values before each range, for its first row's ``_id``."""
    tails = (
        tagged.select(_part(), _position().alias("_position"), "_v")
        .join(F.broadcast(offsets), "_part")
        .where(F.col("_position") > F.col("_size") - rows)
        .select((F.col("_offset") + F.col("_position")).alias("_at"), "_v")
    )
    wanted = offsets.select("_part", "_offset", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("_back"))
    return (
        wanted.where("_back > 0").withColumn("_at", F.col("_offset") - F.col("_back")).join(tails, "_at")
        .groupBy("_part").agg(F.sort_array(F.collect_list(F.struct("_at", "_v"))).alias("_before"))
        .select(F.shiftleft("_part", POSITION_BITS).alias("_id"), F.col("_before._v").alias("_before"))
    )


def _add_up(values: pa.Array, rows: int) -> pa.Array:
    """Sums of every ``rows`` neighbouring values; nulls are ignored, unless there is nothing else."""
    n = len(values) - rows + 1
    wide = pa.decimal256(60, values.type.scale) if pa.types.is_decimal(values.type) else values.type
    filled = pc.fill_null(values.cast(wide), pa.scalar(0).cast(wide))
    total, seen = filled.slice(0, n), pc.is_valid(values.slice(0, n))
    for k in range(1, rows):
        total = pc.add(total, filled.slice(k, n)).cast(wide)
        seen = pc.or_(seen, pc.is_valid(values.slice(k, n)))
    return pc.if_else(seen, total, pa.scalar(None, wide)).cast(values.type)


def trailing_sum(df: DataFrame, order_cols: list[str], value: Column, out: str, rows: int = 3,
                 ranges: int | None = None) -> DataFrame:
    """Sum of ``value`` over each row and the ``rows - 1`` rows before it in the global order.

    Nulls are ignored; the sum is null when every value in the frame is null.
    Rows tied on the order columns are further ordered by the value, so tied
    rows are interchangeable.  After the one range shuffle no row moves again.
    """
    total = df.select(F.sum(value)).schema[0].dataType
    tagged, offsets = _ranged(df.withColumn("_v", value.cast(total)), [*order_cols, "_v"], ranges)
    names = df.columns
    width = len(names)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task holds one range, in order; its first row brings the values before it."""
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(width)
            if before is None:
                known = batch.column(width + 1)[0].as_py() or []
                before = pa.array([None] * (rows - 1 - len(known)) + known, values.type)
            values = pa.concat_arrays([before, values])
            before = values.slice(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], _add_up(values, rows)], [*names, out])

    return (
        tagged.join(F.broadcast(_borders(tagged, offsets, rows)), "_id", "left")
        .select(*df.columns, "_v", "_before")
        .mapInArrow(sums, T.StructType([*df.schema.fields, T.StructField(out, total)]))
    )
