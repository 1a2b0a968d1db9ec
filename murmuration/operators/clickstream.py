"""Registration / landing-page visit analytics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmuration.operators.joins import salted_join
from murmuration.operators.ranking import rank_all


def registration_visits(registrations: DataFrame, visits: DataFrame) -> DataFrame:
    """Every (registration, visit) pair with equal uuid (case-sensitive), copies multiplying.

    Visits are the large side: a crawler uuid can make a large share of them, so its visits
    are spread over several join tasks.
    """
    regs = registrations.select(
        F.col("line_id").alias("reg_line_id"),
        "uuid",
        F.col("d").alias("reg_date"),
        "cust_id",
        "lat",
        "lng",
    )
    vis = visits.select(
        F.col("line_id").alias("visit_line_id"), "uuid", F.col("d").alias("visit_date"), "landing_page"
    )
    joined = salted_join(vis, regs, "uuid")
    return joined.select(
        "reg_line_id", "visit_line_id", "uuid", "reg_date", "cust_id", "lat", "lng", "visit_date", "landing_page"
    )


def page_visit_summary(pairs: DataFrame) -> DataFrame:
    """Per landing page: joined pairs, distinct visitors, distinct non-empty customer ids."""
    return pairs.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("uuid").alias("visitors"),
        F.count_distinct(F.when(F.col("cust_id") != "", F.col("cust_id"))).alias("customers"),
    )


def credit_last_visits(registrations: DataFrame, visits: DataFrame) -> DataFrame:
    """(landing_page, registrations): each registration goes to the page that its visitor saw last.

    That is the visit with the latest date on or before the registration's, on equal dates the
    one with the greatest ``line_id``; registrations without one have a null page. Both feeds
    are first reduced to one row for each visitor and day, so a visitor with millions of visits
    has no more rows than there are days. One sorted pass over those days carries the page on.
    """
    nothing = F.lit(None)
    events = visits.select("uuid", "d", "landing_page", "line_id", F.lit(0).alias("n")).unionByName(
        registrations.select("uuid", "d", nothing.cast("int").alias("landing_page"), nothing.cast("bigint").alias("line_id"), F.lit(1).alias("n"))
    )
    days = events.groupBy("uuid", "d").agg(F.max_by("landing_page", "line_id").alias("page"), F.sum("n").alias("n"))
    so_far = Window.partitionBy("uuid").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = days.withColumn("landing_page", F.last("page", ignorenulls=True).over(so_far)).where("n > 0")
    return credited.groupBy("landing_page").agg(F.sum("n").alias("registrations"))


def page_conversions(registrations: DataFrame, visits: DataFrame) -> DataFrame:
    """Per landing page: visits, distinct visitors, and the registrations credited to it."""
    pages = visits.groupBy("landing_page").agg(F.count("*").alias("visits"), F.count_distinct("uuid").alias("visitors"))
    both = pages.join(credit_last_visits(registrations, visits), "landing_page", "full")
    return both.select("landing_page", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("visits", "visitors", "registrations")])


def pairs_by_visitor(registrations: DataFrame, visits: DataFrame) -> DataFrame:
    """Visitors by their number of registration-visit pairs, most first, with the share that the first ranks hold.

    The pairs are counted, not made: the product of two counts for each visitor.
    """
    counts = registrations.groupBy("uuid").agg(F.count("*").alias("registrations")).join(
        visits.groupBy("uuid").agg(F.count("*").alias("visits")), "uuid"
    )
    pairs = counts.withColumn("pairs", F.col("registrations") * F.col("visits"))
    ranked = rank_all(pairs, [F.desc("pairs"), F.asc("uuid")], running={"pairs": "so_far"})
    total = F.broadcast(ranked.agg(F.sum("pairs").alias("total")))
    return ranked.join(total).select(
        "uuid", "registrations", "visits", "pairs", (F.col("pairs") / F.col("total")).alias("share"),
        F.col("rnk").cast("bigint").alias("rnk"), (F.col("so_far") / F.col("total")).alias("held"),
    )


def monthly_retention(registrations: DataFrame, visits: DataFrame) -> DataFrame:
    """For each month of registration, the share of its visitors who came back in each later month.

    A visitor belongs to the month of their earliest registration. Month 0 has all of them;
    later months without any are left out. Visits are reduced to one row for each visitor and
    month before they are joined, so very frequent visitors weigh no more than others.
    """

    def month(d: Column | str) -> Column:
        return F.trunc(d, "month")

    joined = registrations.groupBy("uuid").agg(month(F.min("d")).alias("cohort"))
    seen = visits.select("uuid", month("d").alias("month")).distinct()
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    back = joined.join(seen, "uuid").where("month > cohort").groupBy("cohort", later.alias("months_after")).agg(F.count("*").alias("active"))
    sizes = joined.groupBy("cohort").agg(F.count("*").alias("registered"))
    counts = sizes.select("cohort", F.lit(0).alias("months_after"), F.col("registered").alias("active")).union(back)
    return counts.join(sizes, "cohort").select("cohort", "months_after", "registered", "active", (F.col("active") / F.col("registered")).alias("share"))
