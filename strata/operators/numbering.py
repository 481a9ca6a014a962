"""Distributed, gap-free row numbering.

``row_number()`` over a window without ``PARTITION BY`` moves every row into one
task, and a window partitioned by a key moves a whole group into one task.  Both
break when a table (or one group of it) is large.  :func:`number_rows` numbers rows
1..n in a given order, optionally restarting per group, without ever putting a
whole table or group into one task:

1. Range-partition the rows on (group, order, tie-breaker) and sort within each
   partition, so every partition holds one contiguous slice of the global order.
   A monotonically increasing tie-breaker lets even a group of identical rows
   spread over many partitions.
2. Take a reliable checkpoint.  Range boundaries come from sampling, so without it
   a recomputation could move rows between partitions; after it, partition
   contents and row positions are fixed on shared storage.
3. Count rows per (partition, group).  That table has at most one row per
   partition and group boundary, and per group at most one row per partition, so
   the running offset per group is a small window.
4. Number each row as its group's offset in earlier partitions plus its position
   inside its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

_POS = "_nr_pos"
_PID = "_nr_pid"
_LOCAL = "_nr_local"
_TIE = "_nr_tie"
_LOCAL_MASK = (1 << 33) - 1


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return max(1, int(conf.get("spark.sql.shuffle.partitions", "200")))


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str = "row_number",
                partition_by: Sequence[str] = (), num_partitions: int | None = None
                ) -> DataFrame:
    """Add ``name`` (long): 1..n in ``order_by`` order, restarting per ``partition_by``.

    ``order_by`` holds sort expressions with explicit NULL placement
    (``F.col("x").asc_nulls_last()``).  Rows equal in every sort key are numbered
    in an arbitrary but fixed order.  NULL group keys form one group.
    """
    checkpoint_dir(df.sparkSession)
    n = num_partitions or _partitions(df)
    group_cols = [F.col(c).asc_nulls_first() for c in partition_by]
    keys = [*group_cols, *order_by, F.col(_TIE).asc()]
    ranged = (df.withColumn(_TIE, F.monotonically_increasing_id())
              .repartitionByRange(n, *keys)
              .sortWithinPartitions(*keys)
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    ranged = ranged.select(
        *[c for c in ranged.columns if c not in (_POS, _TIE)],
        F.shiftright(F.col(_POS), 33).alias(_PID),
        F.col(_POS).bitwiseAND(F.lit(_LOCAL_MASK)).alias(_LOCAL))

    if not partition_by:
        # One row per partition: a table bounded by the partition count.
        counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
        offsets = counts.select(
            _PID, (F.sum("_n").over(Window.orderBy(_PID)) - F.col("_n")).alias("_offset"))
        numbered = ranged.join(F.broadcast(offsets), _PID)
        return numbered.select(
            *[c for c in df.columns],
            (F.col("_offset") + F.col(_LOCAL) + 1).cast("long").alias(name))

    group_alias = {c: f"_nr_g{i}" for i, c in enumerate(partition_by)}
    blocks = ranged.groupBy(_PID, *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first"))
    per_group = Window.partitionBy(*partition_by).orderBy(_PID)
    blocks = blocks.select(
        F.col(_PID).alias("_nr_bpid"),
        *[F.col(c).alias(a) for c, a in group_alias.items()], "_first",
        (F.sum("_n").over(per_group) - F.col("_n")).alias("_offset"))
    cond = [F.col(_PID) == F.col("_nr_bpid")]
    cond += [F.col(c).eqNullSafe(F.col(a)) for c, a in group_alias.items()]
    numbered = ranged.join(blocks, cond)
    return numbered.select(
        *df.columns,
        (F.col("_offset") + F.col(_LOCAL) - F.col("_first") + 1).cast("long").alias(name))


def surrogate_key(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Prepend a gap-free key 1..n in ``order_by`` order (a type-1 surrogate key).

    Keys are positional: they shift when rows are added, so facts should join
    dimensions on natural keys.
    """
    numbered = number_rows(df, order_by, name)
    return numbered.select(name, *df.columns)
