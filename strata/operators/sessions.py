"""Visits and funnels over timed events, also where one user has very many of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IDLE = "INTERVAL 30 MINUTES"


def user_visits(events: DataFrame, idle: str = IDLE) -> DataFrame:
    """Visits per user: runs of events that follow each other by less than ``idle``.

    Reads ``user_id``, ``ts`` and ``event_id``; rows without user or time are left out, and
    repeated rows change nothing.  Events are first joined to runs within each day, then the
    runs to visits, so no task needs all events of a user at once.

    Columns: ``user_id``, ``visit_start``, ``visit_end`` and ``events``, the distinct ids.
    """
    pause = F.expr(idle)
    moments = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
               .select("user_id", "ts", "event_id").distinct())
    in_day = Window.partitionBy("user_id", F.to_date("ts")).orderBy("ts")
    before = F.lag("ts").over(in_day)
    runs = (moments.withColumn("begins", F.when(before.isNull() | (F.col("ts") >= before + pause), F.col("ts")))
            .withColumn("run_start", F.last("begins", ignorenulls=True).over(in_day)))
    spans = runs.groupBy("user_id", "run_start").agg(F.max("ts").alias("run_end"))
    of_user = Window.partitionBy("user_id").orderBy("run_start")
    before = F.lag("run_end").over(of_user)
    starts = F.when(before.isNull() | (F.col("run_start") >= before + pause), F.col("run_start"))
    visits = (spans.withColumn("begins", starts)
              .withColumn("visit_start", F.last("begins", ignorenulls=True).over(of_user))
              .select("user_id", "run_start", "visit_start"))
    return runs.join(visits, ["user_id", "run_start"]).groupBy("user_id", "visit_start").agg(
        F.max("ts").alias("visit_end"), F.countDistinct("event_id").alias("events"))


def event_funnel(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """How many users take ``steps`` in order within 24 hours.

    Each step needs a strictly later time than the one before, and the last lies at most 24
    hours after the first.  Other and repeated events in between do not matter.  For every
    event the latest possible start of its steps is carried forward, which decides whether
    24 hours suffice.  Events are looked at per day, together with those of the day before.

    Columns: ``step``, ``event_type``, ``users`` and ``share`` of the users of step 1.
    """
    day = F.to_date("ts")
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
    seen = known.select("user_id", "event_type", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"),
                        F.explode(F.array(day, F.date_add(day, 1))).alias("day"), day.alias("own_day"))
    earlier = Window.partitionBy("user_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    seen = seen.withColumn("start_1", F.when(F.col("event_type") == steps[0], F.col("at")))
    for n, step in enumerate(steps[1:], 2):
        seen = seen.withColumn(f"start_{n}", F.when(F.col("event_type") == step, F.max(f"start_{n - 1}").over(earlier)))
    within = [F.max((F.col("at") - F.col(f"start_{n}") <= 86_400_000_000).cast("int")).alias(f"reached_{n}")
              for n in range(1, len(steps) + 1)]
    users = seen.where(F.col("day") == F.col("own_day")).groupBy("user_id").agg(*within)
    counts = users.agg(*[F.coalesce(F.sum(f"reached_{n}"), F.lit(0)).alias(f"users_{n}") for n in range(1, len(steps) + 1)])
    rows = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(step).alias("event_type"), F.col(f"users_{n}").alias("users"),
                              (F.col(f"users_{n}").try_cast("double") / F.nullif(F.col("users_1"), F.lit(0))).alias("share"))
                     for n, step in enumerate(steps, 1)])
    return counts.select(F.inline(rows))
