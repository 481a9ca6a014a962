"""Customers over time, and customers entered more than once under different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.silver import clean_customer_columns

HISTORY_COLUMNS = {"cst_key": "customer_key", "cst_firstname_trimmed": "first_name", "cst_lastname_trimmed": "last_name",
                   "cst_marital_status": "marital_status", "cst_gndr": "gender"}
#: Candidates differ by no more single-character edits, names and birth date together.
MOST_EDITS = 2


def customer_history(raw: DataFrame) -> DataFrame:
    """Each customer's cleaned attributes and the days on which they were valid.

    One version per create date, an undated one first; of several rows with one date the
    same is chosen as for the latest version.  A version equal to the one before it is no
    change.  Periods of a customer leave no gaps, and the last one is open.
    """
    text = ["cst_key", "cst_lastname", "cst_firstname", "cst_marital_status", "cst_gndr"]
    per_date = raw.where(F.col("cst_id").isNotNull()).groupBy("cst_id", "cst_create_date").agg(
        F.max(F.struct(*text)).alias("row")).select("cst_id", "cst_create_date", "row.*")
    versions = clean_customer_columns(per_date).select(
        F.col("cst_id").alias("customer_id"), *[F.col(c).alias(name) for c, name in HISTORY_COLUMNS.items()],
        F.col("cst_create_date").alias("valid_from"))
    of_customer = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    attributes = F.struct(*HISTORY_COLUMNS.values())
    changed = (versions.withColumn("attributes", attributes).withColumn("before", F.lag("attributes").over(of_customer))
               .where(F.col("before").isNull() | ~F.col("attributes").eqNullSafe(F.col("before"))))
    following = F.lead("valid_from").over(of_customer)
    return changed.select("customer_id", *HISTORY_COLUMNS.values(), "valid_from",
                          F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"))


def _composed(text: Column) -> Column:
    """Unicode form in which a letter and its accent are one character; empty for null.

    Spark has no function for it, but calls the Unicode library that its collations use.
    """
    return F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), F.coalesce(text, F.lit("")), F.lit(False))


def _with_gaps(text: Column) -> Column:
    """The text itself and every text that leaves one of its characters out."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda at: F.concat(
        F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), shorter))


def _blocks(first: Column, last: Column, born: Column) -> Column:
    """Hashes of which two people within :data:`MOST_EDITS` edits share at least one.

    Two edits leave at least one of first name, last name and birth date untouched, and two
    texts one edit apart become equal when each may lose one character.

    * Same birth date: the last names are equal, or the first names at most one edit apart.
    * One edit in the birth date changes one digit, so its year or its month and day stay;
      one name is equal and the other at most one edit apart.
    * Two edits in the birth date leave both names, and its year, month or day, equal.
    """
    year, month, day = F.substring(born, 1, 4), F.substring(born, 6, 2), F.substring(born, 9, 2)

    def key(kind: int, *parts: Column) -> Column:
        return F.xxhash64(F.lit(kind), *parts)

    keys = [F.array(key(1, last, born), key(2, first, last, month), key(3, first, last, day)),
            F.transform(_with_gaps(first), lambda name: key(4, name, born))]
    # Higher-order functions call a lambda with as many values as it has parameters.
    def near(kind: int, equal: Column, other: Column, date_part: Column) -> Column:
        return F.transform(_with_gaps(other), lambda name: key(kind, equal, name, date_part))

    keys += [near(5, first, last, year), near(6, first, last, F.concat(month, day)),
             near(7, last, first, year), near(8, last, first, F.concat(month, day))]
    return F.array_distinct(F.concat(*keys))


def same_customer_candidates(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Pairs of customer ids whose names and birth dates differ by at most two edits.

    ``distance`` adds up the edits between first names, last names and birth dates, the
    least of all combinations where the customers have several dates.  Case, outer spaces
    and the way accents are encoded do not matter.  Customers without birth date or with a
    missing or blank name take no part.  All such pairs are found: only people who share a
    block are compared, and each pair within the limit shares one.
    """
    def name(column: str) -> Column:
        return _composed(F.lower(F.trim(column)))

    born = demographics.where(F.col("bdate").isNotNull()).select(
        F.col("cid").alias("cst_key"), F.col("bdate").cast("string").alias("born")).distinct()
    people = (customers.select("cst_id", "cst_key", name("cst_firstname_trimmed").alias("first"),
                               name("cst_lastname_trimmed").alias("last"))
              .where((F.trim("first") != "") & (F.trim("last") != "")).join(born, "cst_key")
              .select(F.struct("cst_id", "first", "last", "born").alias("person")))
    blocked = people.select("person", F.explode(_blocks(*[F.col(f"person.{c}") for c in ("first", "last", "born")])).alias("block"))
    a, b = (blocked.select("block", F.col("person").alias(side)) for side in ("a", "b"))
    edits = sum(F.levenshtein(F.col(f"a.{c}"), F.col(f"b.{c}")) for c in ("first", "last", "born"))
    return (a.join(b, "block").where((F.col("a.cst_id") < F.col("b.cst_id")) & (edits <= MOST_EDITS))
            .groupBy(F.col("a.cst_id").alias("customer_a"), F.col("b.cst_id").alias("customer_b"))
            .agg(F.min(edits).alias("distance")))
