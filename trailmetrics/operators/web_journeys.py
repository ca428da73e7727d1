"""What visitors do over several events: page steps, conversion by source, return visits and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmetrics.functions.text import blank_to_null, strip_ws
from trailmetrics.operators.ordering import with_neighbour
from trailmetrics.operators.referrers import ALL_SOURCES, INTERNAL_SOURCE, classify_referrers
from trailmetrics.operators.tracking import order_amount
from trailmetrics.operators.web_kpis import PAGE_VIEW, kpi_rows
from trailmetrics.sources.tracking import param

CHARGE_SUCCESS = "e_cs"
REFUND = "e_cr"


def page_transitions(store: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent steps from one page to the next inside sessions, per day and platform.

    A step counts on the day of its first page, also when the next page follows after midnight.
    """
    views = kpi_rows(store, "session_id").where((F.col("event") == PAGE_VIEW) & F.col("url").isNotNull()).select(
        "day", "platform", strip_ws(F.col("session_id")).alias("session"), F.unix_millis("ts").alias("ms"), "url"
    )
    steps = with_neighbour(views, ["platform", "session"], "ms", ["url"], "next", tiebreak=["url"])
    counts = steps.where(F.col("next_url").isNotNull()).groupBy(
        "day", "platform", F.col("url").alias("from_url"), F.col("next_url").alias("to_url")
    ).agg(F.count(F.lit(1)).alias("transitions"))
    w = Window.partitionBy("day", "platform").orderBy(F.desc("transitions"), "from_url", "to_url")
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "day", "platform", "rank", "from_url", "to_url", "transitions"
    )


def session_source_conversion(store: DataFrame, rules: DataFrame) -> DataFrame:
    """Sessions per external traffic source, and how many are charged at or after their first view from it.

    Source 1 stands for all sources together and is always present.
    """
    rows = store.select("*", strip_ws(F.col("session_id")).alias("session")).where(F.length("session") > 0)
    views = rows.where((F.col("event") == PAGE_VIEW) & F.col("referrer").isNotNull()).select("session", "ts", "referrer")
    external = classify_referrers(views, rules).where(F.col("source_id") != INTERNAL_SOURCE)
    first_views = external.select(
        "session", "ts", F.explode(F.array("source_id", F.lit(ALL_SOURCES).cast("bigint"))).alias("source_id")
    ).groupBy("session", "source_id").agg(F.min("ts").alias("first_view"))
    charges = rows.where(F.col("event") == CHARGE_SUCCESS).groupBy("session").agg(F.max("ts").alias("last_charge"))
    sessions = first_views.join(charges, "session", "left").select(
        "source_id", F.lit(1).alias("one"), (F.col("last_charge") >= F.col("first_view")).alias("charged")
    )
    all_sources = store.sparkSession.range(1).select(
        F.lit(ALL_SOURCES).cast("bigint").alias("source_id"), F.lit(None).cast("int").alias("one"), F.lit(False).alias("charged")
    )
    return sessions.unionByName(all_sources).groupBy("source_id").agg(
        F.count("one").alias("sessions"), F.count_if("charged").alias("converted")
    ).withColumn("share", F.try_divide(F.col("converted").cast("double"), F.col("sessions")))


def visitor_retention(store: DataFrame) -> DataFrame:
    """Share of each day's first-time visitors that have an event on each later day.

    A visitor is reduced to the set of their days, which the calendar bounds however many events they send.
    """
    visits = store.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(F.collect_set("day").alias("days"))
    days = visits.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    returned = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_no")).agg(
        F.count(F.lit(1)).alias("returned")
    )
    size = F.max(F.when(F.col("day_no") == 0, F.col("returned"))).over(Window.partitionBy("cohort_day"))
    return returned.withColumn("visitors", size).select(
        "cohort_day", "day_no", "visitors", "returned", (F.col("returned") / F.col("visitors")).alias("share")
    )


def daily_order_revenue(store: DataFrame) -> DataFrame:
    """Charged, refunded and net amounts per day, platform and currency; a refund counts on its own day."""
    orders = store.where(F.col("event").isin(CHARGE_SUCCESS, REFUND)).select(
        "day", "platform", blank_to_null(param("cut")).alias("currency"), "event", order_amount().alias("amount")
    ).where(F.col("amount").isNotNull())

    def total(event):
        return F.coalesce(F.sum(F.when(F.col("event") == event, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    sums = orders.groupBy("day", "platform", "currency").agg(
        total(CHARGE_SUCCESS).alias("charged_amount"), total(REFUND).alias("refunded_amount")
    )
    return sums.withColumn("net_amount", (F.col("charged_amount") - F.col("refunded_amount")).cast("decimal(28,2)"))
