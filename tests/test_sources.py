"""CSV loading, table sinks and the catalog inventories."""

from __future__ import annotations

import os
import tempfile

import pytest
from strata.sources.raw import load_bronze, load_csv, read_raw
from strata.sources.schemas import ERP_PX_CAT_G1V2, _schema
from strata.sources.sinks import evolve_table, write_table


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    path = os.path.join(folder, "feed.csv")
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_csv_keeps_quoted_empty_and_nulls_unquoted(spark):
    # The category rows are made up for the test.
    path = _csv('id,cat,subcat,maintenance\r\nAC_BO,Acc,"",Yes\r\nAC_HE,,Helmets ,\r\n')
    rows = load_csv(spark, path, ERP_PX_CAT_G1V2).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("AC_BO", "Acc", "", "Yes"),
                                        ("AC_HE", None, "Helmets ", None)]


def test_csv_bad_value_fails_the_load(spark):
    schema = _schema("k STRING, n INT")
    path = _csv("k,n\r\na,1\r\nb,\r\nc,x\r\n")
    with pytest.raises(Exception):
        load_csv(spark, path, schema).collect()
    ok = _csv("k,n\r\na,1\r\nb,\r\n")
    assert [tuple(r) for r in load_csv(spark, ok, schema).orderBy("k").collect()] == \
        [("a", 1), ("b", None)]


def test_write_and_evolve_round_trip(spark):
    df = spark.createDataFrame([("a", 1), ("b", None)], "k string, n int")
    path = os.path.join(tempfile.mkdtemp(prefix="strata-sink-"), "t")
    back = write_table(evolve_table(df, renames={"n": "amount"}, casts={"amount": "bigint"}), path)
    assert back.schema.simpleString() == "struct<k:string,amount:bigint>"
    assert sorted(tuple(r) for r in back.collect()) == [("a", 1), ("b", None)]


def test_bronze_round_trip_through_csv(spark, small_dir):
    """Raw tables written as headed CSV load back to the same rows and types."""
    from strata.sources.schemas import FEEDS
    from tests.compare import diff_multisets, rows_of_spark
    csv_dir = tempfile.mkdtemp(prefix="strata-csvfeeds-")
    paths = {}
    for name in FEEDS:
        path = os.path.join(csv_dir, name)
        (read_raw(spark, small_dir, name).write.option("header", "true")
         .option("lineSep", "\r\n").option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(path))
        paths[name] = path
    bronze = load_bronze(spark, paths, os.path.join(csv_dir, "bronze"))
    for name in FEEDS:
        back = read_raw(spark, bronze, name)
        assert back.schema == read_raw(spark, small_dir, name).schema
        assert not diff_multisets(rows_of_spark(back),
                                  rows_of_spark(read_raw(spark, small_dir, name))), name


def test_snapshot_freezes_rows_and_publish_names_them(spark):
    from pyspark.sql import functions as F

    from strata.sources.sinks import publish_view, snapshot_table
    folder = tempfile.mkdtemp(prefix="strata-snap-")
    path = os.path.join(folder, "t")
    spark.createDataFrame([(1,), (2,)], "n int").write.parquet(path)
    frozen = snapshot_table(spark.read.parquet(path).where(F.col("n") > 0), "frozen_numbers")
    spark.createDataFrame([(3,)], "n int").write.mode("append").parquet(path)
    assert sorted(r.n for r in spark.table("frozen_numbers").collect()) == [1, 2]
    assert frozen.count() == 2
    published = publish_view(spark, "all_numbers", spark.read.parquet(path))
    assert published.count() == 3


def test_csv_blank_number_fails_the_load(spark):
    """Only an unquoted empty number is missing; a blank or a quoted empty one is a bad value."""
    schema = _schema("k STRING, n INT")
    for field in ("  ", '""', '" "'):
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            load_csv(spark, _csv(f"k,n\r\na,1\r\nb,{field}\r\n"), schema).collect()
