"""Full refresh and daily update of the warehouse, and schema evolution of raw tables.

Neither ever overwrites what readers use.  Each run writes its relations to new folders
and publishes them together (see :mod:`strata.plans.publish`).  A run that stops half-way
leaves nothing visible, and running again produces a new, complete run with the same
content.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, reports, rules
from strata.plans.audit import impossible_sales_dates
from strata.plans.publish import (YEAR_PARTITION, Publication, new_run_id, published_runs,
                                  read_layer, register_view, relation_path)
from strata.plans.warehouse import Warehouse
from strata.sources.raw import read_raw
from strata.sources.sinks import evolve_table, write_table

SILVER = ["silver_customers", "silver_products", "silver_sales", "silver_demographics",
          "silver_locations", "silver_categories"]
GOLD = ["dim_customers", "dim_products", "fact_sales", "customer_report", "product_report"]
#: Relations that new order lines change, with the column that holds their sales.
SALES_RELATIONS = {"silver_sales": "sls_sales_new", "fact_sales": "sales",
                   "customer_report": "total_sales", "product_report": "seg_sales"}
#: Up to this many current products (some 150 MB) go to every task that builds the fact.
BROADCAST_PRODUCTS = 500_000


def default_warehouse_root(spark: SparkSession) -> str:
    """``<spark.sql.warehouse.dir>/strata``: where jobs keep the tables they write."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/strata"


def silver_relations(wh: Warehouse) -> dict[str, DataFrame]:
    """The six cleaned relations of a warehouse by name."""
    return {"silver_customers": wh.customers, "silver_products": wh.products,
            "silver_sales": wh.sales, "silver_demographics": wh.demographics,
            "silver_locations": wh.locations, "silver_categories": wh.categories}


def write_fact(run: Publication, silver: Mapping[str, DataFrame]) -> DataFrame:
    """Write both dimensions and the sales fact, which carries their surrogate keys.

    Order lines move once, to their customer, while they are narrow.  The wide rows are
    written where they are made, so each customer's lines lie together in every year.
    """
    customers = run.write(gold.dim_customers(silver["silver_customers"], silver["silver_demographics"],
                                             silver["silver_locations"]), "gold", "dim_customers")
    products = run.write(gold.dim_products(silver["silver_products"], silver["silver_categories"]),
                         "gold", "dim_products")
    if products.count() <= BROADCAST_PRODUCTS:
        products = F.broadcast(products)
    return run.write(gold.fact_sales(silver["silver_sales"], products, customers), "gold", "fact_sales", in_place=True)


def write_reports(run: Publication, fact: DataFrame, as_of: dt.date) -> None:
    """Write the customer and product reports of a stored fact."""
    run.write(reports.customer_report(fact, as_of), "gold", "customer_report")
    run.write(reports.product_report(fact), "gold", "product_report")


def refresh_warehouse(spark: SparkSession, source_dir: str, root: str,
                      as_of: dt.date = rules.AS_OF) -> DataFrame:
    """Rebuild silver and gold from the raw tables; return row counts of what was written.

    Silver is written first; gold is computed from the written silver tables.  Order
    lines with an 8-digit date that is no calendar day are written to
    ``audit/<run id>/impossible_sales_dates``.
    """
    run = Publication(spark, root)
    wh = Warehouse(spark, source_dir, as_of)
    silver = {name: run.write(df, "silver", name, in_place=True) for name, df in silver_relations(wh).items()}
    write_table(impossible_sales_dates(wh.raw("crm_sales_details")),
                f"{run.root}/audit/{run.run_id}/impossible_sales_dates")
    write_reports(run, write_fact(run, silver), as_of)
    run.commit()
    counts = [stored.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
              for name, (layer, stored) in run.written.items()]
    return reduce(DataFrame.unionByName, counts)


def update_with_deliveries(wh: Warehouse, merged_sales: DataFrame, root: str) -> DataFrame:
    """Publish order lines merged with deliveries, and the fact and reports made from them.

    The dimensions are published in the same run, because the fact carries their keys.
    Returns rows and total sales of the four relations that order lines change.
    """
    run = Publication(wh.spark, root)
    sales = run.write(merged_sales, "silver", "silver_sales", in_place=True)
    write_reports(run, write_fact(run, silver_relations(wh) | {"silver_sales": sales}), wh.as_of)
    run.commit()
    totals = []
    for name, column in SALES_RELATIONS.items():
        layer, stored = run.written[name]
        totals.append(stored.agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                                 F.sum(column).cast("long").alias("total_sales"))
                      .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                              "row_count", "total_sales"))
    return reduce(DataFrame.unionByName, totals)


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Id of the newest committed run below ``root``, or None."""
    return max((run_id for _, run_id in published_runs(spark, root).values()), default=None)


def open_warehouse(spark: SparkSession, root: str) -> str | None:
    """Register the views of everything published below ``root``; returns the newest run id."""
    for name, (layer, run_id) in published_runs(spark, root).items():
        columns = read_layer(spark, relation_path(root, layer, name, run_id)).columns
        register_view(spark, root, layer, name, columns)
    return latest_run(spark, root)


def write_version(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Write ``df`` as a new version ``<root>/<layer>/<name>/<run_id>`` and read it back.

    Earlier versions stay untouched, so readers of them are never disturbed.
    """
    return write_table(df, f"{root.rstrip('/')}/{layer}/{name}/{new_run_id()}")


def audit_folder(root: str) -> str:
    """A new folder ``<root>/audit/<run id>`` for one run of the data-quality audit."""
    return f"{root.rstrip('/')}/audit/{new_run_id()}"


def evolve_sales_table(spark: SparkSession, source_dir: str, root: str | None = None
                       ) -> DataFrame:
    """Write raw order lines as a new table with 64-bit amount, quantity and price.

    The source table is only read.  Returns the new table as written.
    """
    root = root or default_warehouse_root(spark)
    raw = read_raw(spark, source_dir, "crm_sales_details")
    widened = evolve_table(raw, casts={"sls_sales": "bigint", "sls_quantity": "bigint",
                                       "sls_price": "bigint"})
    return write_version(widened, root, "bronze", "crm_sales_details_wide")


class PublishedWarehouse:
    """The silver and gold relations published below ``root`` when this object is made.

    Later runs do not change what it reads, so all reads of one report agree.

    Offers the same attributes as :class:`strata.plans.warehouse.Warehouse`, read
    from the stored tables, so reports and analytics run on what the refresh
    published instead of recomputing the joins from the raw feeds.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = rules.AS_OF):
        runs = published_runs(spark, root)
        if not runs:
            raise RuntimeError(f"no committed refresh below {root}")
        self.spark = spark
        self.as_of = as_of
        self._layers = {name: layer for name, (layer, _) in runs.items()}
        self._paths = {name: relation_path(root, layer, name, run_id)
                       for name, (layer, run_id) in runs.items()}

    def _read(self, name: str) -> DataFrame:
        return read_layer(self.spark, self._paths[name])

    def path(self, name: str) -> str:
        """Folder that holds the relation in this state."""
        return self._paths[name]

    def relations(self) -> dict[str, tuple[str, DataFrame]]:
        """Layer and rows of every published relation, by name."""
        return {name: (self._layers[name], self._read(name)) for name in (*SILVER, *GOLD) if name in self._paths}

    customers = property(lambda self: self._read("silver_customers"))
    products = property(lambda self: self._read("silver_products"))
    sales = property(lambda self: self._read("silver_sales"))
    demographics = property(lambda self: self._read("silver_demographics"))
    locations = property(lambda self: self._read("silver_locations"))
    categories = property(lambda self: self._read("silver_categories"))
    customer_dim = property(lambda self: self._read("dim_customers"))
    product_dim = property(lambda self: self._read("dim_products"))
    customer_report = property(lambda self: self._read("customer_report"))
    keyed_customer_dim = customer_dim
    keyed_product_dim = product_dim
    fact = property(lambda self: self._read("fact_sales"))
    keyed_fact = fact
    product_fact = fact

    def fact_between(self, start: dt.date, end: dt.date) -> DataFrame:
        """Fact rows with an order date in ``[start, end]``, reading only those years."""
        df = self.spark.read.parquet(self._paths["fact_sales"])
        cols = [c for c in df.columns if c != YEAR_PARTITION]
        return (df.where(F.col(YEAR_PARTITION).between(start.year, end.year))
                .where(F.col("order_date").between(F.lit(start), F.lit(end)))
                .select(*cols))
