"""Traffic-source classification of referrers.

Each distinct host is classified once and joined back to its events. A rule is looked up, not tried: prefixes of the
host are joined with the rules' texts. Read as a pattern, a rule without signs other than dots is a mask that any host
of its length may fit, so hosts are joined by what is left of them under each mask in use. Only rules with other
signs are matched one by one.
"""

from __future__ import annotations

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmetrics.functions.urls import url_host
from trailmetrics.session import fresh_work_path

INTERNAL_SOURCE = 0
ALL_SOURCES = 1
OTHER_SOURCE = 2
ACTIVE_RULE_TYPE = 0
DEFAULT_OWN_HOSTS = ("www.shopdemo.test", "m.shopdemo.test")


def _java_regex_usable(spark: SparkSession, pattern: str) -> bool:
    """Whether the engine that will run the pattern accepts it."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


#: Signs by which a pattern differs from a plain text; the dot is looked up as a mask.
_PATTERN_SIGNS = r"[\\\[\](){}*+?^$|]"
#: Characters that a dot in a pattern doesn't match.
_LINE_ENDS = "[\n\r\u0085\u2028\u2029]"


def active_rules(rules: DataFrame) -> DataFrame:
    """The lowest ``rule_id`` of each ``url`` among the rules in use; ids 1 and 2 are reserved."""
    active = rules.where((F.col("rule_type") == ACTIVE_RULE_TYPE) & ~F.col("rule_id").isin(ALL_SOURCES, OTHER_SOURCE) & F.col("url").isNotNull())
    return active.groupBy("url").agg(F.min("rule_id").cast("bigint").alias("rule_id"))


def _characters(text: Column) -> Column:
    """The characters of a text that isn't empty."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(text, i, F.lit(1)))


def match_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, rule_id``: the lowest rule of every distinct host that equals it, begins it or as a pattern matches all of it.

    Hosts that no rule fits are absent.
    """
    active = active_rules(rules)
    longest = active.agg(F.max(F.length("url"))).first()[0] or 0
    beginnings = F.transform(F.sequence(F.lit(0), F.least(F.length("host"), F.lit(longest))), lambda n: F.substr("host", F.lit(1), n))
    begun = hosts.select("host", F.explode(beginnings).alias("url")).join(active, "url").select("host", "rule_id")

    dotted = active.where(F.contains("url", F.lit(".")) & ~F.col("url").rlike(_PATTERN_SIGNS))
    masks = dotted.select(F.regexp_replace("url", r"[^.]", "x").alias("mask"), F.length("url").alias("n")).distinct()
    masked = F.array_join(F.zip_with(_characters(F.col("host")), _characters(F.col("mask")), lambda c, m: F.when(m == ".", m).otherwise(c)), "")
    fitted = hosts.where(~F.col("host").rlike(_LINE_ENDS)).select("host", F.length("host").alias("n")).join(masks, "n").select(
        "host", masked.alias("url")).join(dotted, "url").select("host", "rule_id")

    signs = [row for row in active.where(F.col("url").rlike(_PATTERN_SIGNS)).collect() if _java_regex_usable(hosts.sparkSession, row["url"])]
    patterns = hosts.sparkSession.createDataFrame([(row["rule_id"], f"^(?:{row['url']})\\z") for row in signs], "rule_id bigint, pattern string")
    matched = hosts.join(F.broadcast(patterns), F.regexp_like("host", "pattern")).select("host", "rule_id")
    return begun.unionByName(fitted).unionByName(matched).groupBy("host").agg(F.min("rule_id").alias("rule_id"))


def classify_referrers(events: DataFrame, rules: DataFrame, referrer_col: str = "referrer",
                       own_hosts=DEFAULT_OWN_HOSTS) -> DataFrame:
    """Add ``host`` and ``source_id`` for the referrer column of each row.

    Empty and own hosts give 0, hosts without a rule 2 (other).
    """
    with_host = events.withColumn("host", url_host(F.col(referrer_col)))
    inner = (F.coalesce(F.col("host"), F.lit("")) == "") | F.col("host").isin(list(own_hosts))
    hosts = with_host.where(~inner).select("host").distinct()
    # Rules are looked up in several ways, for each of which the hosts would be gathered from all events again.
    path = fresh_work_path(events.sparkSession, "referrer-hosts")
    hosts.write.parquet(path)
    found = match_hosts(events.sparkSession.read.schema("host string").parquet(path), rules)
    source = F.when(inner, F.lit(INTERNAL_SOURCE)).otherwise(F.coalesce("rule_id", F.lit(OTHER_SOURCE))).cast("bigint")
    return with_host.join(found, "host", "left").select(*with_host.columns, source.alias("source_id"))
