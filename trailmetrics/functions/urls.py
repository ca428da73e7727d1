"""URL helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL as written: the text after ``://`` up to the first / : ? or #.

    A URL without ``://`` is read as if ``http://`` were in front of it.
    ``parse_url`` is not used because it returns NULL for paths holding spaces.
    """
    with_scheme = F.when(F.instr(url, "://") > 0, url).otherwise(F.concat(F.lit("http://"), url))
    return F.regexp_extract(with_scheme, r"://([^/:?#]*)", 1)


def decoded_or_null(raw: Column) -> Column:
    """URL-decode (``+`` becomes a space); NULL when the text is not valid escaped UTF-8.

    ``try_url_decode`` gives NULL for broken escapes and U+FFFD for bytes that are
    not UTF-8; the second case is detected by a replacement character that the raw
    text did not spell out.  Most values hold no escapes and are taken as they are;
    the others are decoded once, as the only element of an array.
    """
    spelled = F.instr(raw, "�") > 0
    escaped = F.instr(F.upper(raw), "%EF%BF%BD") > 0
    decoded = F.transform(F.array(F.try_url_decode(raw)), lambda v: F.when(~((F.instr(v, "�") > 0) & ~spelled & ~escaped), v))
    return F.when((F.instr(raw, "%") > 0) | (F.instr(raw, "+") > 0), decoded[0]).otherwise(raw)


def ipv4_number(ip: Column) -> Column:
    """Unsigned 32-bit number of a dotted IPv4 address; NULL when not valid IPv4."""
    pattern = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
    octets = [F.regexp_extract(ip, pattern, i).try_cast("bigint") for i in range(1, 5)]
    valid = F.coalesce(ip.rlike(pattern), F.lit(False))
    for octet in octets:
        valid = valid & (octet <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)


def ipv4_text(number: Column) -> Column:
    """Dotted text of an unsigned 32-bit address number."""
    parts = [F.shiftright(number, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.concat_ws(".", *parts)
