"""Named warehouse jobs.

Each job is a function ``job(spark, source_dir) -> DataFrame`` that reads the raw
tables in ``source_dir`` (one parquet file per table, named after it) and returns
its result lazily.  Jobs that write (silver tables, the refresh, schema evolution, feed loads)
write below the session's warehouse or checkpoint folder and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.intervals import overlapping_periods
from strata.operators.sessions import event_funnel as funnel
from strata.plans import (analytics, audit, behaviour, changes, customers, estimates, feed, forecast, insights, predictions,
                          reports, silver)
from strata.plans.publish import Publication
from strata.plans.refresh import (PublishedWarehouse, audit_folder, default_warehouse_root, silver_relations, update_with_deliveries,
                                  write_fact, write_version)
from strata.plans.warehouse import Warehouse
from strata.session import configure
from strata.sources.raw import raw_path, read_events
from strata.sources.schemas import SALES_FEED_LINES
from strata.streaming import event_stream, feed_stream


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(configure(spark), source_dir)


# -- silver ---------------------------------------------------------------------------

def _write_silver(wh: Warehouse, name: str, relation: str) -> DataFrame:
    """Write a cleaned relation as a new table version; returns it as read back."""
    return write_version(getattr(wh, relation), default_warehouse_root(wh.spark), "silver", name)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean CRM customers: every row of a repeated id dropped, names trimmed, codes decoded."""
    return _write_silver(_wh(spark, source_dir), "silver_customers", "customers")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean product versions: key split, cost filled, line decoded, validity derived."""
    return _write_silver(_wh(spark, source_dir), "silver_products", "products")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean order lines: integer dates parsed, amounts and prices repaired."""
    wh = _wh(spark, source_dir)
    root = default_warehouse_root(wh.spark)
    write_version(audit.impossible_sales_dates(wh.raw("crm_sales_details")), root, "audit", "impossible_sales_dates")
    return _write_silver(wh, "silver_sales", "sales")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP demographics: key prefix stripped, future birth dates nulled, gender decoded."""
    return _write_silver(_wh(spark, source_dir), "silver_demographics", "demographics")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean ERP locations: hyphens removed from keys, countries normalised."""
    return _write_silver(_wh(spark, source_dir), "silver_locations", "locations")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ERP category lookup, unchanged."""
    return _write_silver(_wh(spark, source_dir), "silver_categories", "categories")


def customer_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One cleaned row per customer id: its latest version."""
    wh = _wh(spark, source_dir)
    return silver.customer_latest_versions(wh.raw("crm_customer_info"))


def evolve_sales_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines rewritten as a new table with 64-bit amount, quantity and price."""
    from strata.plans.refresh import evolve_sales_table
    return evolve_sales_table(configure(spark), source_dir)


# -- gold -----------------------------------------------------------------------------

def _publish_gold(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write one gold relation and publish it; returns it as read back."""
    run = Publication(wh.spark, default_warehouse_root(wh.spark))
    stored = run.write(df, "gold", name)
    run.commit()
    return stored


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the customer dimension with its surrogate key."""
    wh = _wh(spark, source_dir)
    return _publish_gold(wh, "dim_customers", wh.keyed_customer_dim)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the product dimension (current versions) with its surrogate key."""
    wh = _wh(spark, source_dir)
    return _publish_gold(wh, "dim_products", wh.keyed_product_dim)


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the wide sales fact, orphans kept, with the dimensions whose keys it carries."""
    wh = _wh(spark, source_dir)
    run = Publication(wh.spark, default_warehouse_root(wh.spark))
    fact = write_fact(run, silver_relations(wh))
    run.commit()
    return fact


def customer_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish lifetime measures, age band and value segment per customer."""
    wh = _wh(spark, source_dir)
    return _publish_gold(wh, "customer_report", reports.customer_report(wh.fact, wh.as_of))


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish lifetime measures and revenue segment per product."""
    wh = _wh(spark, source_dir)
    return _publish_gold(wh, "product_report", reports.product_report(wh.fact))


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine headline measures with their historical labels and formulas."""
    wh = _wh(spark, source_dir)
    return reports.kpi_report(wh.product_fact, wh.product_dim, wh.customer_dim)


def corrected_kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nine headline measures computed as their labels say."""
    wh = _wh(spark, source_dir)
    return reports.kpi_report(wh.fact, wh.product_dim, wh.customer_dim, corrected=True)


def customer_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and revenue per age band and value segment."""
    wh = _wh(spark, source_dir)
    return reports.customer_segment_summary(reports.customer_report(wh.fact, wh.as_of))


def product_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products and revenue per category and revenue segment."""
    return reports.product_segment_summary(reports.product_report(_wh(spark, source_dir).fact))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of silver and gold into the session's warehouse folder; row counts."""
    from strata.plans.refresh import refresh_warehouse as refresh
    spark = configure(spark)
    return refresh(spark, source_dir, default_warehouse_root(spark))


# -- profiles and breakdowns ----------------------------------------------------------

def country_value_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw country values beside their cleaned form."""
    return analytics.country_value_domain(_wh(spark, source_dir).raw("erp_loc_a101"))


def category_value_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category values with the maintenance label."""
    return analytics.category_value_domain(_wh(spark, source_dir).raw("erp_px_cat_g1v2"))


def order_date_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date and whole months between."""
    # The fact keeps every order line, so its dates are those of the cleaned lines.
    lines = _wh(spark, source_dir).sales
    return analytics.order_date_span(lines.withColumnRenamed("sls_order_dt", "order_date"))


def birthday_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oldest and youngest birthday and the span in years."""
    return analytics.birthday_span(_wh(spark, source_dir).customer_dim)


def quantity_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total units and lines with a quantity."""
    return analytics.quantity_totals(_wh(spark, source_dir).product_fact)


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean repaired unit price."""
    return analytics.average_price(_wh(spark, source_dir).product_fact)


def entity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and distinct counts of orders, products and customers."""
    wh = _wh(spark, source_dir)
    return analytics.entity_counts(wh.product_fact, wh.product_dim, wh.customer_dim)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per country."""
    return analytics.customers_by_country(_wh(spark, source_dir).customer_dim)


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers per gender."""
    return analytics.customers_by_gender(_wh(spark, source_dir).customer_dim)


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct current products per category."""
    return analytics.products_by_category(_wh(spark, source_dir).product_dim)


def average_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean current product cost per category."""
    return analytics.average_cost_by_category(_wh(spark, source_dir).product_dim)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total repaired sales per category."""
    return analytics.revenue_by_category(_wh(spark, source_dir).product_fact)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total repaired sales per customer, largest first."""
    return analytics.revenue_by_customer(_wh(spark, source_dir).fact)


def quantity_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total units per customer country, largest first."""
    return analytics.quantity_by_country(_wh(spark, source_dir).fact)


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and distinct customers per year."""
    return analytics.sales_by_year(_wh(spark, source_dir).fact)


def sales_by_month_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and distinct customers per month of the year."""
    return analytics.sales_by_month_of_year(_wh(spark, source_dir).fact)


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and distinct customers per calendar month."""
    return analytics.sales_by_month(_wh(spark, source_dir).fact)


def country_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units and orders per year, country and category."""
    return analytics.country_category_revenue(_wh(spark, source_dir).fact)


# -- trends and rankings --------------------------------------------------------------

def running_total_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales and their running total."""
    return analytics.running_total(_wh(spark, source_dir).product_fact, "month")


def running_average_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly running total with the running mean of monthly mean prices."""
    return analytics.running_average(_wh(spark, source_dir).product_fact, "month")


def running_average_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly running total with the running mean of yearly mean prices."""
    return analytics.running_average(_wh(spark, source_dir).product_fact, "year")


def product_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly product sales against the product's mean and previous year."""
    return analytics.product_year_over_year(_wh(spark, source_dir).product_fact)


def category_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly category sales against the previous year, with growth."""
    return analytics.category_year_over_year(_wh(spark, source_dir).product_fact)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per category and its share of all sales."""
    return analytics.category_share(_wh(spark, source_dir).product_fact)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 products with the highest sales."""
    return analytics.top_products(_wh(spark, source_dir).product_fact, 5)


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 products with the lowest sales."""
    return analytics.bottom_products(_wh(spark, source_dir).product_fact, 5)


def ranked_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 best-selling products with a gapped rank."""
    return analytics.ranked_top_products(_wh(spark, source_dir).product_fact, 10)


def ranked_bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 worst-selling products with a gapped rank."""
    return analytics.ranked_bottom_products(_wh(spark, source_dir).product_fact, 5)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by first-order month and their activity in later months."""
    return analytics.customer_cohorts(_wh(spark, source_dir).fact)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order cohort still ordering 3, 6 and 12 months later."""
    return analytics.customer_retention(_wh(spark, source_dir).fact)


def shipping_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-to-shipment days per order month."""
    return analytics.shipping_delays(_wh(spark, source_dir).sales)


def approx_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    return estimates.approx_buyers_by_month(_wh(spark, source_dir).fact)


def order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated order value percentiles per year."""
    return estimates.order_value_percentiles(_wh(spark, source_dir).product_fact)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least 1 % of all order lines."""
    return estimates.frequent_products(_wh(spark, source_dir).product_fact, 0.01)


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue forecast for the next months per category."""
    return forecast.monthly_revenue_forecast(_wh(spark, source_dir).product_fact)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast error per category on its last six months, beside a flat forecast."""
    return forecast.forecast_backtest(_wh(spark, source_dir).product_fact)


# -- quality --------------------------------------------------------------------------

def _check(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return audit.quality_checks(_wh(spark, source_dir))[name]()
    job.__name__ = name
    job.__doc__ = f"Offending rows of the ``{name}`` data-quality check."
    return job


null_customer_ids = _check("null_customer_ids")
duplicate_customer_ids = _check("duplicate_customer_ids")
duplicate_product_ids = _check("duplicate_product_ids")
surplus_customer_rows = _check("surplus_customer_rows")
untrimmed_text_rows = _check("untrimmed_text_rows")
invalid_product_costs = _check("invalid_product_costs")
invalid_order_dates = _check("invalid_order_dates")
date_order_violations = _check("date_order_violations")
price_repair_audit = _check("price_repair_audit")
sales_consistency = _check("sales_consistency")
birthdates_out_of_range = _check("birthdates_out_of_range")
orphan_sales_products = _check("orphan_sales_products")
orphan_sales_customers = _check("orphan_sales_customers")
customer_join_fanout = _check("customer_join_fanout")


def impossible_sales_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines with an 8-digit date that is no calendar day, one row per value."""
    return audit.impossible_sales_dates(_wh(spark, source_dir).raw("crm_sales_details"))


def quality_audit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of offending rows per data-quality check.

    The offending rows are written for review to a new folder
    ``<warehouse>/audit/<run id>`` first; the summary counts them.
    """
    from strata.plans.refresh import audit_folder, default_warehouse_root
    wh = _wh(spark, source_dir)
    return audit.run_quality_audit(wh, audit_folder(default_warehouse_root(wh.spark)))


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of declared keys, the customer foreign key and text widths."""
    return audit.constraint_audit(_wh(spark, source_dir))


def current_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last version of each full product key."""
    return audit.current_product_versions(_wh(spark, source_dir).products)


def gender_source_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct CRM and ERP gender pairs."""
    wh = _wh(spark, source_dir)
    return audit.gender_source_pairs(wh.customers, wh.demographics)


def product_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored end dates beside the next version's start."""
    return audit.product_version_history(_wh(spark, source_dir).raw("crm_prd_info"))


def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw tables with column and row counts."""
    from strata.sources.catalog import table_inventory as inventory
    from strata.sources.schemas import RAW_TABLES
    return inventory({t: spark.read.parquet(raw_path(source_dir, t)) for t in RAW_TABLES})


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw column with position, type and NULL count."""
    from strata.sources.catalog import column_null_profile as profile
    from strata.sources.schemas import RAW_TABLES
    return profile({t: spark.read.parquet(raw_path(source_dir, t)) for t in RAW_TABLES})


# -- feed -----------------------------------------------------------------------------

def load_sales_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed order lines of the delivered files, each file loaded once.

    New files are appended to the lasting load ledger of this feed (invalid lines go to
    its quarantine), and all rows loaded so far are returned.
    """
    state = _ingest_deliveries(spark, source_dir)
    return feed_stream.accepted_rows(spark, state).select(*feed.FEED_OUTPUT_COLUMNS)


def feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid lines of each delivered file (first delivery), with the rule they break."""
    _, quarantined = feed.load_sales_feed(_wh(spark, source_dir).raw("sales_feed_lines"))
    return quarantined


def merge_sales_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines with every delivered line upserted, latest delivery winning.

    The result is written as a new table version below the warehouse folder and
    returned as read back.
    """
    wh = _wh(spark, source_dir)
    merged = feed.merge_sales_feed(wh.raw("crm_sales_details"), wh.raw("sales_feed_lines"))
    return write_version(merged, default_warehouse_root(wh.spark), "silver", "merged_sales")


def daily_warehouse_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load new deliveries, merge them into the order lines and republish fact and reports."""
    wh = _wh(spark, source_dir)
    merged = feed_stream.merged_sales(spark, _ingest_deliveries(spark, source_dir), wh.sales)
    return update_with_deliveries(wh, merged, default_warehouse_root(wh.spark))


# -- streaming ------------------------------------------------------------------------

def _open_stream(spark: SparkSession, source_dir: str, table: str, feed: str, schema: StructType
                 ) -> tuple[DataFrame, str]:
    """A stream of the files of a table, and the lasting ledger folder for it.

    The table is either one parquet file beside the other tables (streamed from
    ``source_dir`` with a file-name filter) or a folder of parquet files (streamed
    from that folder, so files landing there later are picked up).
    """
    path = raw_path(source_dir, table)
    first = feed_stream.first_file(spark, path)
    folder, name_filter = (source_dir, f"{table}.parquet") if first.path.endswith(f"/{table}.parquet") else (path, None)
    state = feed_stream.ledger_path(default_warehouse_root(spark), first, feed)
    return feed_stream.read_feed_stream(spark, folder, name_filter, feed_stream.FILES_PER_BATCH, schema), state


def _ingest_deliveries(spark: SparkSession, source_dir: str) -> str:
    """Stream feed files not loaded before into the lasting ledger; returns its folder."""
    lines, state = _open_stream(configure(spark), source_dir, "sales_feed_lines", "feed", SALES_FEED_LINES)
    feed_stream.run_to_completion(lines, state)
    return state


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per user from the event stream, late events included."""
    schema = read_events(configure(spark), source_dir).schema
    events, state = _open_stream(spark, source_dir, "events", "events", schema)
    event_stream.ingest_events(events, state)
    return event_stream.visits_so_far(spark, state)


def stream_sales_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order lines after streaming in every delivery (upsert, re-deliveries ignored)."""
    state = _ingest_deliveries(spark, source_dir)
    return feed_stream.merged_sales(spark, state, _wh(spark, source_dir).sales)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per order date from the streamed deliveries."""
    return feed_stream.daily_revenue(spark, _ingest_deliveries(spark, source_dir))


def stream_feed_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: data, invalid and repeated lines, and whether it is a re-delivery."""
    return feed_stream.file_audit(spark, _ingest_deliveries(spark, source_dir))


def stream_late_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: lines arriving more than a week after their order date."""
    return feed_stream.late_lines(spark, _ingest_deliveries(spark, source_dir))


# -- insights -------------------------------------------------------------------------

def repeated_order_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order numbers that occur on more than one raw line or are missing."""
    return insights.repeated_order_numbers(_wh(spark, source_dir).raw("crm_sales_details"))


def current_category_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category and subcategory pairs in use by current products."""
    return insights.current_category_pairs(_wh(spark, source_dir).product_dim)


def product_margins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales, cost and gross margin per product."""
    wh = _wh(spark, source_dir)
    return insights.product_margins(wh.sales, wh.products)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share orders, with their lift."""
    return insights.products_bought_together(_wh(spark, source_dir).raw("crm_sales_details"))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return insights.rfm_segments(_wh(spark, source_dir).fact)


def _cleaned_feed(wh: Warehouse) -> DataFrame:
    valid, _ = feed.load_sales_feed(wh.raw("sales_feed_lines"))
    return feed.clean_feed_rows(valid)


def delivery_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse order lines that deliveries replaced."""
    wh = _wh(spark, source_dir)
    return insights.delivery_corrections(wh.sales, _cleaned_feed(wh))


def late_line_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of delivered lines that arrive more than a week late, per week."""
    return insights.late_line_trend(_cleaned_feed(_wh(spark, source_dir)))


def overlapping_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of one product whose stored validity periods overlap."""
    found = overlapping_periods(_wh(spark, source_dir).raw("crm_prd_info"), "prd_key", "prd_id", "prd_start_dt", "prd_end_dt")
    return found.withColumnsRenamed({"first_id": "first_prd_id", "second_id": "second_prd_id"})


def sales_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by year, country and category with every subtotal and the grand total."""
    return analytics.sales_subtotals(_wh(spark, source_dir).fact)


def time_to_next_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers wait before they order again."""
    wh = _wh(spark, source_dir)
    return behaviour.time_to_next_order(wh.fact, wh.as_of)


def next_purchase_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sequences over several orders that many customers follow."""
    return behaviour.next_purchase_patterns(_wh(spark, source_dir).sales)


def reorder_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """How probably each customer orders again within the next two months."""
    return predictions.reorder_probability(_wh(spark, source_dir).sales)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that they never bought and most probably buy next."""
    wh = _wh(spark, source_dir)
    return predictions.product_recommendations(wh.sales, wh.products)


def event_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who view, then click, then purchase within a day."""
    return funnel(read_events(configure(spark), source_dir), ["view", "click", "purchase"])


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the customer dimension with history as a new table version and return it."""
    wh = _wh(spark, source_dir)
    history = customers.customer_history(wh.raw("crm_customer_info"))
    return write_version(history, default_warehouse_root(spark), "gold", "customer_history")


def same_customer_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that probably belong to one person."""
    wh = _wh(spark, source_dir)
    return customers.same_customer_candidates(silver.customer_latest_versions(wh.raw("crm_customer_info")), wh.demographics)


# -- published states ------------------------------------------------------------------

def _refreshed(spark: SparkSession, source_dir: str) -> PublishedWarehouse:
    """The state of the warehouse right after a full refresh."""
    refresh_warehouse(spark, source_dir)
    return PublishedWarehouse(spark, default_warehouse_root(spark))


def layer_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The relations that a full refresh publishes, with kind, columns and rows."""
    from strata.sources.catalog import layer_inventory as inventory
    return inventory(_refreshed(spark, source_dir).relations())


def layer_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the relations that a full refresh publishes, with type and NULLs."""
    from strata.sources.catalog import layer_columns as columns
    return columns(_refreshed(spark, source_dir).relations())


def refresh_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that a daily update after a full refresh adds to and removes from each relation."""
    before = _refreshed(spark, source_dir)
    daily_warehouse_update(spark, source_dir)
    root = default_warehouse_root(spark)
    return changes.refresh_differences(before, PublishedWarehouse(spark, root), f"{audit_folder(root)}/differences")


def report_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the refreshed customer report up to date with all deliveries; returns its changes."""
    state = _refreshed(spark, source_dir)
    delivered = feed.clean_feed_rows(feed_stream.accepted_rows(spark, _ingest_deliveries(spark, source_dir)))
    return changes.update_customer_report(state, delivered, default_warehouse_root(spark))
