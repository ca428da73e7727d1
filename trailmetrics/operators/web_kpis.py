"""Daily web KPIs over the event store.

Platform grouping is {platform, all}; browser grouping is {(browser, version),
(browser, all)} with no (all, all) row; location grouping is (country),
(country, province), (country, province, city) with no grand total.  Every set
is computed with ``groupingSets`` in one aggregation, so distinct counts and
session spans are recomputed inside each set rather than summed.  Rows with a
blank platform or a blank counted id are dropped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmetrics.functions.text import has_text, strip_ws
from trailmetrics.functions.timeparts import MS_PER_DAY, utc_hour_from_ms
from trailmetrics.operators.referrers import ALL_SOURCES, INTERNAL_SOURCE, classify_referrers

ALL = "all"
UNKNOWN = "unknown"
LAUNCH = "e_l"
PAGE_VIEW = "e_pv"
HOURS = [f"h{h:02d}" for h in range(24)]
DEPTH_BUCKETS = [
    ("pv1", 1, 2), ("pv2", 2, 3), ("pv3", 3, 4), ("pv4", 4, 5),
    ("pv5_10", 5, 10), ("pv10_30", 10, 30), ("pv30_60", 30, 60), ("pv60_plus", 60, None),
]


def _label(col: str, rolled: str = ALL) -> Column:
    return F.when(F.grouping(col) == 1, F.lit(rolled)).otherwise(F.col(col))


def _platform_sets(extra: list[str]) -> list[list[str]]:
    return [["day", "platform", *extra], ["day", *extra]]


def _browser_sets(extra: list[str]) -> list[list[str]]:
    return [
        ["day", "platform", "browser", "browser_version", *extra],
        ["day", "platform", "browser", *extra],
        ["day", "browser", "browser_version", *extra],
        ["day", "browser", *extra],
    ]


def kpi_rows(store: DataFrame, counted: str) -> DataFrame:
    """Store rows with a platform and a non-blank counted id."""
    return store.where(F.col("platform").isNotNull() & has_text(F.col(counted)))


def with_browser_keys(df: DataFrame) -> DataFrame:
    """browser / browser_version with NULLs as unknown (a NULL browser makes both unknown)."""
    return df.withColumns({
        "browser": F.coalesce(F.col("browser"), F.lit(UNKNOWN)),
        "browser_version": F.when(F.col("browser").isNull(), F.lit(UNKNOWN)).otherwise(
            F.coalesce(F.col("browser_version"), F.lit(UNKNOWN))
        ),
    })


def _distinct_count(rows: DataFrame, id_col: str, out: str, by_browser: bool) -> DataFrame:
    if by_browser:
        rows = with_browser_keys(rows).select("day", "platform", "browser", "browser_version", id_col)
        grouped = rows.groupingSets(_browser_sets([]), "day", "platform", "browser", "browser_version")
        return grouped.agg(
            _label("platform").alias("_p"), _label("browser_version").alias("_v"),
            F.count_distinct(id_col).alias(out),
        ).select("day", F.col("_p").alias("platform"), "browser", F.col("_v").alias("browser_version"), out)
    rows = rows.select("day", "platform", id_col)
    grouped = rows.groupingSets(_platform_sets([]), "day", "platform")
    return grouped.agg(_label("platform").alias("_p"), F.count_distinct(id_col).alias(out)).select(
        "day", F.col("_p").alias("platform"), out
    )


def new_users(store: DataFrame, by_browser: bool = False) -> DataFrame:
    """Distinct visitors with a launch event per day and platform (it does not mean first seen)."""
    rows = kpi_rows(store, "visitor_id").where(F.col("event") == LAUNCH)
    return _distinct_count(rows, "visitor_id", "new_users", by_browser)


def active_users(store: DataFrame, by_browser: bool = False) -> DataFrame:
    """Distinct visitors with any event per day and platform."""
    return _distinct_count(kpi_rows(store, "visitor_id"), "visitor_id", "active_users", by_browser)


def active_members(store: DataFrame, by_browser: bool = False) -> DataFrame:
    """Distinct member ids (as written) on page views per day and platform."""
    rows = kpi_rows(store, "member_id").where(F.col("event") == PAGE_VIEW)
    return _distinct_count(rows, "member_id", "active_members", by_browser)


MEMBER_ID_PATTERN = r"^[0-9a-zA-Z]{1,32}\z"


def first_day_new_members(store: DataFrame, registry: DataFrame, by_browser: bool = False) -> DataFrame:
    """Rows of new members on their first day: well-formed ids absent from the registry.

    The input is first reduced to distinct (member, day, platform[, browser])
    tuples, so the per-member minimum and the join back handle a few tuples per
    member however many events a member has.
    """
    rows = kpi_rows(store, "member_id").where(F.col("member_id").rlike(MEMBER_ID_PATTERN))
    cols = ["member_id", "day", "platform"]
    if by_browser:
        rows = with_browser_keys(rows)
        cols += ["browser", "browser_version"]
    tuples = rows.select(*cols).distinct()
    tuples = tuples.join(registry.select("member_id"), "member_id", "left_anti")
    first = tuples.groupBy("member_id").agg(F.min("day").alias("day"))
    return tuples.join(first, ["member_id", "day"], "left_semi")


def new_members(store: DataFrame, registry: DataFrame, by_browser: bool = False) -> DataFrame:
    """Distinct new members on their first day, in every platform they used that day."""
    rows = first_day_new_members(store, registry, by_browser)
    return _distinct_count(rows, "member_id", "new_members", by_browser)


def _hour_columns(hour: Column, value: Column | None, agg: str) -> list[Column]:
    out = []
    for h, name in enumerate(HOURS):
        if agg == "count":
            out.append(F.count_if(hour == h).alias(name))
        else:
            out.append(F.coalesce(F.sum(F.when(hour == h, value)), F.lit(0)).cast("bigint").alias(name))
    return out


def hourly_active_users(store: DataFrame) -> DataFrame:
    """Distinct visitors per UTC hour, by platform and all, as h00..h23."""
    rows = kpi_rows(store, "visitor_id").select(
        "day", "platform", "visitor_id", utc_hour_from_ms(F.unix_millis("ts")).alias("hour")
    ).distinct()
    grouped = rows.groupingSets(_platform_sets(["hour", "visitor_id"]), "day", "platform", "hour", "visitor_id")
    per_visitor_hour = grouped.agg(_label("platform").alias("_p")).select("day", F.col("_p").alias("platform"), "hour")
    return per_visitor_hour.groupBy("day", "platform").agg(*_hour_columns(F.col("hour"), None, "count"))


def _session_rows(store: DataFrame) -> DataFrame:
    rows = kpi_rows(store, "session_id")
    return rows.withColumns({"session": strip_ws(F.col("session_id")), "ms": F.unix_millis("ts")})


def _ceil_seconds(ms_sum: Column) -> Column:
    return F.floor((ms_sum + 999) / 1000).cast("bigint")


def session_stats(store: DataFrame, by_browser: bool = False) -> DataFrame:
    """Sessions and total session length per day and platform (and browser).

    A session's span is its latest minus earliest event time inside the group;
    spans longer than a day add nothing; the group's milliseconds are summed and
    then rounded up to whole seconds.
    """
    rows = _session_rows(store)
    if by_browser:
        rows = with_browser_keys(rows)
        keys = ["day", "platform", "browser", "browser_version", "session"]
        sets = _browser_sets(["session"])
        labels = [_label("platform").alias("platform"), F.col("browser"), _label("browser_version").alias("browser_version")]
        out_keys = ["day", "platform", "browser", "browser_version"]
    else:
        keys = ["day", "platform", "session"]
        sets = _platform_sets(["session"])
        labels = [_label("platform").alias("platform")]
        out_keys = ["day", "platform"]
    per_session = rows.select(*keys, "ms").groupingSets(sets, *keys).agg(
        *[lbl.alias("_" + name) for lbl, name in zip(labels, out_keys[1:])],
        (F.max("ms") - F.min("ms")).alias("span"),
    ).select("day", *[F.col("_" + k).alias(k) for k in out_keys[1:]], "span")
    span = F.when(F.col("span") > MS_PER_DAY, F.lit(0)).otherwise(F.col("span"))
    return per_session.groupBy(*out_keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        _ceil_seconds(F.sum(span)).alias("session_length_s"),
    )


def _per_session_hour(store: DataFrame) -> DataFrame:
    rows = _session_rows(store).withColumn("hour", utc_hour_from_ms(F.col("ms")))
    keys = ["day", "platform", "hour", "session"]
    return rows.select(*keys, "ms").groupingSets(_platform_sets(["hour", "session"]), *keys).agg(
        _label("platform").alias("_p"), (F.max("ms") - F.min("ms")).alias("span")
    ).select("day", F.col("_p").alias("platform"), "hour", "span")


def hourly_sessions(store: DataFrame) -> DataFrame:
    """Distinct sessions with an event in each UTC hour, as h00..h23."""
    per = _per_session_hour(store)
    return per.groupBy("day", "platform").agg(*_hour_columns(F.col("hour"), None, "count"))


def hourly_session_length(store: DataFrame) -> DataFrame:
    """Per hour, the sum of session spans measured inside that hour, rounded up to seconds."""
    per = _per_session_hour(store)
    sums = per.groupBy("day", "platform").agg(*_hour_columns(F.col("hour"), F.col("span"), "sum"))
    return sums.select("day", "platform", *[_ceil_seconds(F.col(h)).alias(h) for h in HOURS])


def _page_views(store: DataFrame, counted: str) -> DataFrame:
    return kpi_rows(store, counted).where((F.col("event") == PAGE_VIEW) & F.col("url").isNotNull())


def view_depth(store: DataFrame, counted: str = "visitor_id") -> DataFrame:
    """Visitors (or sessions) per day and platform in eight page-view depth buckets.

    The ``all`` row is the sum of the platform rows.
    """
    per = _page_views(store, counted).groupBy("day", "platform", counted).agg(F.count(F.lit(1)).alias("n"))
    buckets = []
    for name, low, high in DEPTH_BUCKETS:
        cond = F.col("n") >= low if high is None else (F.col("n") >= low) & (F.col("n") < high)
        buckets.append(F.count_if(cond).alias(name))
    grouped = per.groupingSets([["day", "platform"], ["day"]], "day", "platform")
    return grouped.agg(_label("platform").alias("_p"), *buckets).select(
        "day", F.col("_p").alias("platform"), *[b[0] for b in DEPTH_BUCKETS]
    )


def page_views_by_browser(store: DataFrame) -> DataFrame:
    """Page views with a URL by day, platform and browser; views without a visitor id count too."""
    views = store.where(F.col("platform").isNotNull() & (F.col("event") == PAGE_VIEW) & F.col("url").isNotNull())
    rows = with_browser_keys(views)
    keys = ["day", "platform", "browser", "browser_version"]
    return rows.select(*keys).groupingSets(_browser_sets([]), *keys).agg(
        _label("platform").alias("_p"), _label("browser_version").alias("_v"), F.count(F.lit(1)).alias("page_views")
    ).select("day", F.col("_p").alias("platform"), "browser", F.col("_v").alias("browser_version"), "page_views")


LOCATION_LEVELS = [["country"], ["country", "province"], ["country", "province", "city"]]


def _location_sets(extra: list[str]) -> list[list[str]]:
    return [["day", *p, *level, *extra] for p in (["platform"], []) for level in LOCATION_LEVELS]


def location_stats(store: DataFrame) -> DataFrame:
    """Visitors, sessions and bounce sessions by day, platform and location level.

    A bounce is a session with exactly one view inside the group.
    """
    rows = kpi_rows(kpi_rows(store, "visitor_id"), "session_id").where(F.col("event") == PAGE_VIEW)
    keys = ["day", "platform", "country", "province", "city"]
    labels = [
        _label("platform").alias("_platform"), _label("province").alias("_province"), _label("city").alias("_city"),
    ]
    out = ["day", F.col("_platform").alias("platform"), "country", F.col("_province").alias("province"),
           F.col("_city").alias("city")]
    per_session = rows.select(*keys, "session_id").groupingSets(_location_sets(["session_id"]), *keys, "session_id").agg(
        *labels, F.count(F.lit(1)).alias("views")
    ).select(*out, "views")
    sessions = per_session.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("views") == 1).alias("bounces")
    )
    visitors = rows.select(*keys, "visitor_id").groupingSets(_location_sets([]), *keys).agg(
        *labels, F.count_distinct("visitor_id").alias("visitors")
    ).select(*out, "visitors")
    return visitors.join(sessions, keys, "inner").select(*keys, "visitors", "sessions", "bounces")


def _inbound_rows(store: DataFrame, rules: DataFrame, need_visitor: bool) -> DataFrame:
    rows = kpi_rows(store, "session_id").where((F.col("event") == PAGE_VIEW) & F.col("referrer").isNotNull())
    if need_visitor:
        rows = kpi_rows(rows, "visitor_id")
    return classify_referrers(rows, rules)


def inbound_stats(store: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct visitors and sessions per external source (1 = all sources) by day and platform."""
    rows = _inbound_rows(store, rules, True).where(F.col("source_id") != INTERNAL_SOURCE)
    keys = ["day", "platform", "source_id"]
    sets = [["day", "platform", "source_id"], ["day", "platform"], ["day", "source_id"], ["day"]]
    return rows.select(*keys, "visitor_id", "session_id").groupingSets(sets, *keys).agg(
        _label("platform").alias("_p"),
        F.when(F.grouping("source_id") == 1, F.lit(ALL_SOURCES)).otherwise(F.col("source_id")).alias("_s"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_distinct("session_id").alias("sessions"),
    ).select("day", F.col("_p").alias("platform"), F.col("_s").cast("bigint").alias("source_id"), "visitors", "sessions")


VIEW_BUCKET_MS = 60_000


def inbound_bounces(store: DataFrame, rules: DataFrame) -> DataFrame:
    """Bounces per external source by day and platform, from the order of views in a session.

    An external view bounces unless the next view of its session is internal.
    Source 1 counts sessions whose last view is external and is always present.

    Views are ordered inside one-minute buckets of a session.  A bucket keeps its
    bounces per source and its first and last source; only the last view of a
    bucket has to look at the next bucket.
    """
    group = ["day", "platform", "session_id"]
    rows = _inbound_rows(store, rules, False).select(
        "day", F.explode(F.array(F.col("platform"), F.lit(ALL))).alias("platform"), "session_id",
        F.unix_millis("ts").alias("ms"), "source_id", "url",
    ).withColumn("bucket", F.floor(F.col("ms") / VIEW_BUCKET_MS))
    in_bucket = Window.partitionBy(*group, "bucket").orderBy("ms", "source_id", "url")
    views = rows.withColumns({"next": F.lead("source_id").over(in_bucket), "place": F.row_number().over(in_bucket)})
    external = F.col("source_id") != INTERNAL_SOURCE
    per_source = views.groupBy(*group, "bucket", "source_id").agg(
        F.count_if(external & (F.col("next") != INTERNAL_SOURCE)).alias("bounces"),
        F.min("place").alias("first_place"), F.max("place").alias("last_place"),
    )
    buckets = per_source.groupBy(*group, "bucket").agg(
        F.collect_list(F.struct("source_id", "bounces")).alias("inner"),
        F.min_by("source_id", "first_place").alias("first_source"),
        F.max_by("source_id", "last_place").alias("last_source"),
    )
    following = F.lead("first_source").over(Window.partitionBy(*group).orderBy("bucket"))
    buckets = buckets.withColumn("following", following)
    leaves = F.col("last_source") != INTERNAL_SOURCE

    def count(source, condition):
        return F.array(F.struct(source.cast("bigint").alias("source_id"), condition.cast("bigint").alias("bounces")))

    counts = F.concat(
        "inner",
        count(F.col("last_source"), leaves & F.coalesce(F.col("following") != INTERNAL_SOURCE, F.lit(True))),
        count(F.lit(ALL_SOURCES), leaves & F.col("following").isNull()),
    )
    return buckets.select("day", "platform", F.inline(counts)).where(external).groupBy("day", "platform", "source_id").agg(
        F.sum("bounces").alias("bounces")
    )


def approx_active_users(store: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct visitors per day and platform (and all), exact for small groups.

    ``approx_count_distinct`` keeps a fixed-size sketch per group, so the visitor
    ids are never shuffled.  Groups whose estimate is under ``exact_below`` are
    recounted exactly over their own rows, which by construction are few.
    """
    rows = kpi_rows(store, "visitor_id").select("day", "platform", "visitor_id")
    grouped = rows.groupingSets(_platform_sets([]), "day", "platform")
    est = grouped.agg(_label("platform").alias("_p"), F.approx_count_distinct("visitor_id", rsd).alias("_est")).select(
        "day", F.col("_p").alias("platform"), "_est"
    )
    small = est.where(F.col("_est") < exact_below).select("day", "platform")
    expanded = rows.select("day", "visitor_id", F.explode(F.array(F.col("platform"), F.lit(ALL))).alias("platform"))
    exact = expanded.join(small, ["day", "platform"], "left_semi").groupBy("day", "platform").agg(
        F.count_distinct("visitor_id").alias("_exact")
    )
    return est.join(exact, ["day", "platform"], "left").select(
        "day", "platform", F.coalesce(F.col("_exact"), F.col("_est")).cast("bigint").alias("est_active_users")
    )


#: Sketches of 2^14 registers: a standard error of about 0.8 %, and exact counts for small groups.
SUMMARY_SIZE = 14


def visitor_summaries(store: DataFrame) -> DataFrame:
    """``day, platform, visitors``: a mergeable sketch of each day's distinct visitors, small whatever their number."""
    return kpi_rows(store, "visitor_id").groupBy("day", "platform").agg(F.hll_sketch_agg("visitor_id", SUMMARY_SIZE).alias("visitors"))


def period_active_users(summaries: DataFrame) -> DataFrame:
    """Estimated distinct visitors per week (from Sunday) and month, by platform and overall, from daily summaries."""
    starts = F.array(F.struct(F.lit("week").alias("grain"), F.date_sub("day", F.dayofweek("day") - 1).alias("period_start")),
                     F.struct(F.lit("month").alias("grain"), F.trunc("day", "month").alias("period_start")))
    days = summaries.select(F.inline(starts), "platform", "visitors")
    days = days.select("grain", "period_start", F.explode(F.array("platform", F.lit(ALL))).alias("platform"), "visitors")
    return days.groupBy("grain", "period_start", "platform").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("est_active_users"))
