"""Sinks: write, snapshot, publish and evolve tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return a DataFrame reading it back.

    Never point ``path`` at a table the same plan reads; write a new location
    and switch readers to it instead.
    """
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_table(df: DataFrame, name: str | None = None) -> DataFrame:
    """Freeze a result: reliable checkpoint to the shared checkpoint folder.

    Unlike a view, later reads see the rows as they were when the snapshot was
    taken, and the lineage is cut so a lost executor does not recompute it.
    """
    checkpoint_dir(df.sparkSession)
    frozen = df.checkpoint(eager=True)
    if name:
        frozen.createOrReplaceTempView(name)
    return frozen


def publish_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Publish or replace a named relation for the session."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def evolve_table(df: DataFrame, renames: Mapping[str, str] | None = None,
                 casts: Mapping[str, str] | None = None) -> DataFrame:
    """Rename and retype columns, keeping their order; values are converted, not reset."""
    renames = dict(renames or {})
    casts = dict(casts or {})
    cols = []
    for name in df.columns:
        col = F.col(name)
        new_name = renames.get(name, name)
        if new_name in casts:
            col = col.cast(casts[new_name])
        elif name in casts:
            col = col.cast(casts[name])
        cols.append(col.alias(new_name))
    return df.select(*cols)
