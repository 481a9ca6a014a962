"""strata: a Spark-native sales warehouse.

Raw CRM and ERP feeds (bronze) are audited and cleaned into silver tables, shaped into
a star schema (gold) and turned into KPIs, rankings, trends and customer and product
reports.  Every step is a DataFrame transformation, so Catalyst plans the whole chain
and the work scales with the cluster.

Layout:

* ``strata.functions``  column rules (``Column -> Column``): trimming, code decoding,
  integer dates, whole-month spans, exact rounding.
* ``strata.sources``    raw table schemas and readers, the CSV feed parser and sinks.
* ``strata.operators``  reusable table operators: de-duplication, distributed row
  numbering, quality checks, top-k, running totals, upserts.
* ``strata.plans``      the warehouse itself: silver, gold, analytics, reports, audits
  and the full refresh.
* ``strata.streaming``  incremental ingest of daily feed deliveries.
* ``strata.jobs``       one function per named job, ``job(spark, source_dir)``.
"""

__version__ = "0.1.0"
