"""Parse raw tracking-beacon lines.

A line is ``ip^Aserver_time^Ahost^Arequest`` where ``^A`` is the two characters
``^`` and ``A``.  The request is ``/t.gif?`` followed by URL-encoded
``key=value`` pairs joined by ``&``.  Everything here is built-in Spark
expressions, so parsing runs inside the scan stage with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmetrics.functions.urls import decoded_or_null

FIELD_SEPARATOR = r"\^A"
# Event codes the collector accepts: launch, page view, charge request,
# charge success, charge refund, custom event.
EVENT_CODES = ["e_l", "e_pv", "e_crt", "e_cs", "e_cr", "e_e"]

REASON_MALFORMED = "malformed"
REASON_BAD_TIME = "bad_time"
REASON_BAD_EVENT = "bad_event"
REASON_ACCEPTED = "accepted"
REASON_UNUSABLE_TIME = "unusable_time"


def request_pairs(request: Column) -> Column:
    """Valid decoded (k, v) pairs of a request, in order.

    Pieces after the first ``?`` are split on ``&`` and each at its first ``=``.
    Pieces without ``=``, with an empty key or value, or whose value does not
    decode are dropped.
    """
    query = F.substr(request, F.instr(request, "?") + 1)
    pieces = F.filter(F.split(query, "&", -1), lambda p: F.instr(p, "=") > 1)
    pairs = F.transform(pieces, lambda p: F.struct(F.substring_index(p, "=", 1).alias("k"), F.substr(p, F.instr(p, "=") + 1).alias("raw")))
    decoded = F.transform(pairs, lambda p: F.struct(p["k"].alias("k"), decoded_or_null(p["raw"]).alias("v")))
    return F.filter(decoded, lambda p: p["v"] != "")


def last_wins_map(pairs: Column, reversed_keys: Column) -> Column:
    """Map of (k, v) pairs where a repeated key keeps its last value.

    ``reversed_keys`` is the column of the pairs' keys in reverse order; a pair
    is kept when its key's first position in that array is its own, which is
    the last occurrence in the original order.  Only comparisons, no map copies,
    and none for the usual request whose keys all differ.
    """
    n = F.size(pairs)
    kept = F.filter(pairs, lambda p, i: F.array_position(reversed_keys, p["k"]) == n - i)
    return F.when(F.size(F.array_distinct(reversed_keys)) == n, F.map_from_entries(pairs)).otherwise(F.map_from_entries(kept))


#: Keys and still encoded values of the pieces that have both.
_PIECES = r"(?:^|&)([^=&]+)=([^&]+)"
#: A sign between values that are decoded together.
_BETWEEN = "\x01"


def _with_params(lines: DataFrame, request: Column) -> DataFrame:
    """Add ``params``, the map of the decoded parameters of a request; a repeated key keeps its last value.

    All values are decoded at once. Requests with repeated keys, or with values that don't decode or hold the sign
    between values, are read piece by piece instead.
    """
    query = F.substr(request, F.instr(request, "?") + 1)
    lines = lines.withColumn("_query", query)
    lines = lines.withColumns({"_keys": F.regexp_extract_all("_query", F.lit(_PIECES), 1), "_raw": F.regexp_extract_all("_query", F.lit(_PIECES), 2)})
    lines = lines.withColumn("_text", F.try_url_decode(F.array_join("_raw", _BETWEEN)))
    lines = lines.withColumn("_values", F.split("_text", _BETWEEN, -1))
    n = F.size("_keys")
    plain = (F.size("_values") == n) & (F.size(F.array_distinct("_keys")) == n) & (F.instr("_text", "\ufffd") == 0)
    lines = lines.withColumn("_pairs", F.when(~F.coalesce(plain, F.lit(False)), request_pairs(request)))
    lines = lines.withColumn("_rkeys", F.reverse(F.transform("_pairs", lambda p: p["k"])))
    params = F.when(F.col("_pairs").isNull() & F.col("_query").isNotNull(), F.map_from_arrays("_keys", "_values")).otherwise(
        last_wins_map(F.col("_pairs"), F.col("_rkeys")))
    # The map comes out of a one-row generator: filters on ``params`` or what follows from it
    # cannot be pushed below it, so a line's parameters are decoded once even when
    # later steps filter on them.
    return lines.select("*", F.inline(F.array(F.struct(params.alias("params"))))).drop(
        "_query", "_keys", "_raw", "_text", "_values", "_pairs", "_rkeys")


def server_ms(text: Column) -> Column:
    """Epoch seconds written as a decimal number, in whole milliseconds (truncated)."""
    seconds = text.try_cast("decimal(38,9)")
    return (seconds * 1000).try_cast("bigint")


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed fields and a rejection ``reason`` to every raw line.

    Columns added: ip, server_ms, host, params and reason, one of malformed,
    bad_time, bad_event or accepted (the first that applies).  Client-sent
    parameters named ``ip`` or ``s_time`` stay in params and never replace the
    server's fields.
    """
    fields = F.split(F.col(line_col), FIELD_SEPARATOR, -1)
    well_formed = (F.size(fields) == 4) & (F.instr(F.try_element_at(fields, F.lit(4)), "?") > 0)
    parsed = lines.withColumn("_fields", fields).withColumn("_ok", F.coalesce(well_formed, F.lit(False)))
    parsed = parsed.select(
        "*",
        F.when(F.col("_ok"), F.try_element_at(F.col("_fields"), F.lit(1))).alias("ip"),
        F.when(F.col("_ok"), server_ms(F.try_element_at(F.col("_fields"), F.lit(2)))).alias("server_ms"),
        F.when(F.col("_ok"), F.try_element_at(F.col("_fields"), F.lit(3))).alias("host"),
        F.when(F.col("_ok"), F.try_element_at(F.col("_fields"), F.lit(4))).alias("_request"),
    )
    parsed = _with_params(parsed, F.col("_request")).drop("_request")
    event = F.element_at(F.col("params"), F.lit("en"))
    reason = (
        F.when(~F.col("_ok"), F.lit(REASON_MALFORMED))
        .when(F.col("server_ms").isNull(), F.lit(REASON_BAD_TIME))
        .when(event.isNull() | ~event.isin(EVENT_CODES), F.lit(REASON_BAD_EVENT))
        .otherwise(F.lit(REASON_ACCEPTED))
    )
    return parsed.withColumn("reason", reason).withColumnRenamed("_ok", "well_formed").drop("_fields")


def param(name: str) -> Column:
    return F.element_at(F.col("params"), F.lit(name))


def line_reasons(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add only the validation ``reason`` to every raw line (same rules as :func:`parse_lines`).

    Deciding ``bad_event`` needs only the last valid ``en`` value, so just the
    ``en`` pieces are decoded, not the whole parameter map; this keeps the
    quarantine pass cheap.  Reasons come out of a one-row generator, as parameters
    do in :func:`parse_lines`, so filters on them don't work them out again.
    """
    fields = F.split(F.col(line_col), FIELD_SEPARATOR, -1)
    request = F.try_element_at(fields, F.lit(4))
    well_formed = F.coalesce((F.size(fields) == 4) & (F.instr(request, "?") > 0), F.lit(False))
    time_ms = server_ms(F.try_element_at(fields, F.lit(2)))
    query = F.substr(request, F.instr(request, "?") + 1)
    en_pieces = F.filter(F.split(query, "&", -1), lambda p: p.startswith("en=") & (F.length(p) > 3))
    en_values = F.filter(F.transform(en_pieces, lambda p: decoded_or_null(F.substr(p, F.lit(4)))), lambda v: v.isNotNull())
    event = F.try_element_at(en_values, F.lit(-1))
    reason = (
        F.when(~well_formed, F.lit(REASON_MALFORMED))
        .when(time_ms.isNull(), F.lit(REASON_BAD_TIME))
        .when(F.coalesce(event.isin(EVENT_CODES), F.lit(False)), F.lit(REASON_ACCEPTED))
        .otherwise(F.lit(REASON_BAD_EVENT))
    )
    return lines.select("*", F.inline(F.array(F.struct(reason.alias("reason"), time_ms.alias("server_ms")))))


#: The start of a line up to its parameters, with a time that surely has a date.
_USUAL_START = r"^[^?^]*\^A\d{1,11}(?:\.\d{1,9})?\^A[^?^]*\^A[^?^]*\?"


def surely_accepted(line: Column) -> Column:
    """True for most accepted lines, found without taking them apart; others may be accepted or not."""
    query = F.concat(F.lit("&"), F.substr(line, F.instr(line, "?") + 1))
    one_event = F.substring_index(query, "&en=", 2) == query
    known = F.substring_index(F.substring_index(query, "&en=", -1), "&", 1).isin(EVENT_CODES)
    return F.coalesce((F.substring_index(line, "^A", 4) == line) & one_event & known & line.rlike(_USUAL_START), F.lit(False))


#: Server times that have a date: the years 1 to 9999.
STORABLE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def with_storage_reason(lines: DataFrame) -> DataFrame:
    """Mark accepted lines whose server time has no calendar date, which no day of the store can hold."""
    unusable = (F.col("reason") == REASON_ACCEPTED) & ~F.col("server_ms").between(*STORABLE_MS)
    return lines.withColumn("reason", F.when(unusable, F.lit(REASON_UNUSABLE_TIME)).otherwise(F.col("reason")))
