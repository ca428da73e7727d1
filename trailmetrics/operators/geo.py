"""IP geolocation: region normalisation, range lookup and reverse lookup.

The range lookup is an equi-join on /16 bins followed by a ``between`` check.
A bare ``between`` join would be planned as a nested loop; binning turns it into
a hash join.  The binned range table is bounded by the IPv4 space (at most
65,536 bins plus one per range), so Spark sends it to all executors unless it is
larger than its broadcast limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmetrics.functions.regions import DEFAULT_LAN_PROVINCE, UNKNOWN, split_location
from trailmetrics.functions.urls import ipv4_number, ipv4_text

BIN_SHIFT = 16


def normalize_regions(ip_ranges: DataFrame, lan_province: str = DEFAULT_LAN_PROVINCE) -> DataFrame:
    """start_ip, end_ip, location, country, province, city for every range."""
    parts = split_location(F.col("location"), lan_province)
    return ip_ranges.select(
        "start_ip", "end_ip", "location",
        parts["country"].alias("country"), parts["province"].alias("province"), parts["city"].alias("city"),
    )


def binned_ranges(regions: DataFrame) -> DataFrame:
    """One row per range and /16 bin it overlaps."""
    return regions.select(
        F.explode(F.sequence(F.shiftright("start_ip", BIN_SHIFT), F.shiftright("end_ip", BIN_SHIFT))).alias("_bin"),
        F.col("start_ip").alias("_start"), F.col("end_ip").alias("_end"),
        F.col("country").alias("_country"), F.col("province").alias("_province"), F.col("city").alias("_city"),
    )


def attach_location(events: DataFrame, regions: DataFrame, ip_col: str = "ip", keep_number: bool = False) -> DataFrame:
    """Add country, province and city by the range holding each event's IPv4 address.

    Invalid addresses and addresses in no range get ``unknown`` in all three.
    ``regions`` is the output of :func:`normalize_regions`.
    """
    binned = binned_ranges(regions)
    with_number = events.withColumn("_ip_number", ipv4_number(F.col(ip_col)))
    with_number = with_number.withColumn("_ip_bin", F.shiftright("_ip_number", BIN_SHIFT))
    cond = (F.col("_ip_bin") == F.col("_bin")) & F.col("_ip_number").between(F.col("_start"), F.col("_end"))
    joined = with_number.join(binned, cond, "left")
    out = joined.withColumns({
        "country": F.coalesce(F.col("_country"), F.lit(UNKNOWN)),
        "province": F.coalesce(F.col("_province"), F.lit(UNKNOWN)),
        "city": F.coalesce(F.col("_city"), F.lit(UNKNOWN)),
    })
    if keep_number:
        out = out.withColumnRenamed("_ip_number", "ip_number")
    return out.drop("_bin", "_start", "_end", "_country", "_province", "_city", "_ip_bin", "_ip_number")


def ip_ranges_for_place(ip_ranges: DataFrame, place: str = "北京") -> DataFrame:
    """Ranges whose location or area contains ``place`` (case-sensitive), with dotted bounds."""
    if not place:
        raise ValueError("place must be a non-empty string")
    hit = (F.instr(F.col("location"), place) > 0) | (F.instr(F.coalesce(F.col("area"), F.lit("")), place) > 0)
    return ip_ranges.where(hit).select(
        "start_ip", "end_ip",
        ipv4_text(F.col("start_ip")).alias("start_text"), ipv4_text(F.col("end_ip")).alias("end_text"),
        "location", "area",
    )

