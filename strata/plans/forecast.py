"""Monthly revenue forecast per category: trend plus month-of-year level.

Per category the model is ``revenue(t) = slope * t + level[month of year]``, with
``t`` the month index.

* The slope is the mean year-over-year change divided by 12: a month is paired
  with the same month one year earlier, so the seasonal level cancels out.  A
  category with less than 13 months of history falls back to the least-squares
  slope over its months, and to 0 with a single month.
* Each month-of-year level is the mean of ``revenue - slope * t`` over that
  calendar month; a calendar month never seen uses the mean over all months.

Everything is a group-by or an equi-join over the monthly table (one row per
category and month, so bounded by time and the category list); the fact is read
by one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import month_start
from strata.session import checkpoint_dir
from strata.sources.sinks import snapshot_table

HORIZON_MONTHS = 3


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per category and calendar month (dated lines only).

    Every category has all months from its first sale to the last month of the whole
    history; months without sales have revenue 0.
    """
    sold = (fact.where(F.col("order_date").isNotNull())
            .groupBy("epx_category", month_start("order_date").alias("month"))
            .agg(F.sum("sales").cast("double").alias("revenue")))
    sold = snapshot_table(sold)
    end = sold.agg(F.max("month")).scalar()
    months = sold.groupBy("epx_category").agg(F.min("month").alias("first")).select(
        "epx_category", F.explode(F.sequence("first", end, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.lit(0.0).alias("revenue"))
    return months.unionByName(sold).groupBy("epx_category", "month").agg(F.sum("revenue").alias("revenue"))


def _month_index(col: Column) -> Column:
    return F.year(col) * 12 + F.month(col) - 1


def fit(monthly: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-category slope and history, and per (category, month of year) levels."""
    m = monthly.select("epx_category", "month", "revenue",
                       _month_index(F.col("month")).cast("double").alias("t"))
    prior = m.select(F.col("epx_category").alias("_cat"), (F.col("t") + 12).alias("_t"),
                     F.col("revenue").alias("_prev"))
    yoy = (m.join(prior, F.col("epx_category").eqNullSafe(F.col("_cat"))
                  & (F.col("t") == F.col("_t")))
           .groupBy("epx_category")
           .agg(F.avg((F.col("revenue") - F.col("_prev")) / 12.0).alias("yoy_slope")))
    sums = m.groupBy("epx_category").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("t").alias("st"),
        F.sum("revenue").alias("sy"), F.sum(F.col("t") * F.col("revenue")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.max("month").alias("last_month"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    ols = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom
                 ).otherwise(F.lit(0.0))
    trend = (sums.join(yoy.withColumnRenamed("epx_category", "_cat"),
                       F.col("epx_category").eqNullSafe(F.col("_cat")), "left")
             .select("epx_category", "n", "last_month",
                     F.coalesce(F.col("yoy_slope"), ols).alias("slope")))
    detrended = (m.join(trend.select(F.col("epx_category").alias("_cat"), "slope"),
                        F.col("epx_category").eqNullSafe(F.col("_cat")))
                 .select("epx_category", F.month("month").alias("month_of_year"),
                         (F.col("revenue") - F.col("slope") * F.col("t")).alias("level")))
    levels = detrended.groupBy("epx_category", "month_of_year").agg(
        F.avg("level").alias("level"))
    overall = detrended.groupBy("epx_category").agg(F.avg("level").alias("mean_level"))
    trend = (trend.join(overall.withColumnRenamed("epx_category", "_cat"),
                        F.col("epx_category").eqNullSafe(F.col("_cat")))
             .drop("_cat"))
    return trend, levels


def monthly_revenue_forecast(fact: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast revenue per category for the ``horizon`` months after the whole history.

    All categories share the forecast months, and no forecast is below 0.

    Columns: category, forecast month, months ahead, forecast revenue, the monthly
    trend, the month-of-year effect (level above the category's mean level) and
    the months of history used.
    """
    # The monthly table (one row per category and month) feeds six branches of the
    # fit; a reliable checkpoint computes it from the fact once.
    checkpoint_dir(fact.sparkSession)
    trend, levels = fit(monthly_revenue(fact).checkpoint(eager=True))
    ahead = trend.select(
        "epx_category", "slope", "mean_level", "n", "last_month",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
    ahead = ahead.withColumn("forecast_month", F.add_months("last_month", F.col("months_ahead")))
    levels = levels.select(F.col("epx_category").alias("_cat"), "month_of_year", "level")
    joined = ahead.join(
        levels, F.col("epx_category").eqNullSafe(F.col("_cat"))
        & (F.month("forecast_month") == F.col("month_of_year")), "left")
    t = _month_index(F.col("forecast_month")).cast("double")
    level = F.coalesce(F.col("level"), F.col("mean_level"))
    return joined.select(
        "epx_category", "forecast_month", F.col("months_ahead").cast("int"),
        F.greatest(F.col("slope") * t + level, F.lit(0.0)).alias("forecast_revenue"),
        F.col("slope").alias("trend_per_month"),
        (level - F.col("mean_level")).alias("month_effect"),
        F.col("n").cast("long").alias("history_months"))


#: Months held out at the end of each category's history by the backtest.
BACKTEST_MONTHS = 6


def _predict(months: DataFrame, trend: DataFrame, levels: DataFrame) -> DataFrame:
    """Forecast for each (category, month) row of ``months`` from a fitted model."""
    params = trend.select(F.col("epx_category").alias("_cat"), "slope", "mean_level")
    lv = levels.select(F.col("epx_category").alias("_lcat"), "month_of_year", "level")
    joined = (months.join(params, F.col("epx_category").eqNullSafe(F.col("_cat")), "left")
              .join(lv, F.col("epx_category").eqNullSafe(F.col("_lcat"))
                    & (F.month("month") == F.col("month_of_year")), "left"))
    t = _month_index(F.col("month")).cast("double")
    return joined.select(
        "epx_category", "month", "revenue",
        # greatest() would skip the NULL forecast of a category without earlier months.
        F.when(F.col("slope").isNotNull(), F.greatest(
            F.col("slope") * t + F.coalesce("level", "mean_level"), F.lit(0.0))).alias("forecast_revenue"))


def forecast_backtest(fact: DataFrame, holdout: int = BACKTEST_MONTHS) -> DataFrame:
    """Score the forecast on each category's last ``holdout`` months of history.

    The model is fitted without those months and compared with them, beside a
    flat forecast (the mean of the fitted months).  One row per category with
    held-out months: their number, the mean absolute error of both forecasts and
    the reduction of error in percent.  A category that started within the held-out months
    has no forecast, so its errors are NULL.
    """
    checkpoint_dir(fact.sparkSession)
    monthly = monthly_revenue(fact).checkpoint(eager=True)
    last = monthly.groupBy(F.col("epx_category").alias("_cat")).agg(F.max("month").alias("_last"))
    tagged = (monthly.join(last, F.col("epx_category").eqNullSafe(F.col("_cat")))
              .withColumn("_held", F.col("month") > F.add_months("_last", -holdout))
              .select("epx_category", "month", "revenue", "_held"))
    train = tagged.where(~F.col("_held")).drop("_held")
    held = tagged.where(F.col("_held")).drop("_held")
    trend, levels = fit(train)
    flat = train.groupBy(F.col("epx_category").alias("_fcat")).agg(F.avg("revenue").alias("_flat"))
    scored = (_predict(held, trend, levels)
              .join(flat, F.col("epx_category").eqNullSafe(F.col("_fcat")), "left"))
    out = scored.groupBy("epx_category").agg(
        F.count(F.lit(1)).cast("long").alias("held_out_months"),
        F.avg(F.abs(F.col("revenue") - F.col("forecast_revenue"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("revenue") - F.col("_flat"))).alias("flat_mean_abs_error"))
    return out.withColumn(
        "error_reduction_pct",
        F.when(F.col("flat_mean_abs_error") > 0,
               (1 - F.col("mean_abs_error") / F.col("flat_mean_abs_error")) * 100))
