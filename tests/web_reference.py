"""A plain-Python reading of the tracking-log rules, used as a brute-force reference in tests.

It processes the rows one by one with the standard library, independently of
the Spark code, and is only meant for the small test tables.
"""

from __future__ import annotations

import bisect
import datetime as dt
import math
import re
from collections import defaultdict
from decimal import Decimal, InvalidOperation
from urllib.parse import unquote_to_bytes

EVENTS = {"e_l", "e_pv", "e_crt", "e_cs", "e_cr", "e_e"}
BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def decode(value: str):
    if BAD_ESCAPE.search(value):
        return None
    try:
        return unquote_to_bytes(value.replace("+", " ")).decode("utf-8")
    except UnicodeDecodeError:
        return None


def parse(line: str):
    """(reason, ip, server_ms, host, params)."""
    fields = line.split("^A")
    if len(fields) != 4 or "?" not in fields[3]:
        return "malformed", None, None, None, None
    ip, time_text, host, request = fields
    try:
        seconds = Decimal(time_text.strip())
        ms = int(seconds * 1000) if seconds.is_finite() else None
    except InvalidOperation:
        ms = None
    params = {}
    for piece in request.split("?", 1)[1].split("&"):
        if "=" not in piece:
            continue
        key, raw = piece.split("=", 1)
        if not key or not raw:
            continue
        value = decode(raw)
        if value is None:
            continue
        params.pop(key, None)
        params[key] = value
    if ms is None:
        return "bad_time", ip, None, host, params
    if params.get("en") not in EVENTS:
        return "bad_event", ip, ms, host, params
    return "accepted", ip, ms, host, params


def blank(value):
    return None if value is None or value.strip() == "" else value


def event_rows(lines):
    """Deduplicated store rows as dicts (without user-agent fields)."""
    groups = defaultdict(list)
    for line in lines:
        reason, ip, ms, _host, params = parse(line)
        if reason != "accepted":
            continue
        key = (ms, params.get("u_ud"), params.get("u_mid"), params.get("en"))
        groups[key].append((ip, params))
    out = []
    for (ms, visitor, member, event), copies in groups.items():
        row = {"ms": ms, "event": event, "visitor_id": blank(visitor), "member_id": blank(member)}
        for col, key in [("platform", "pl"), ("session_id", "u_sd"), ("url", "p_url"), ("referrer", "p_ref"), ("title", "tt")]:
            values = [blank(p.get(key)) for _, p in copies]
            values = [v for v in values if v is not None]
            row[col] = max(values) if values else None
        row["ip"] = max(ip for ip, _ in copies)
        row["day"] = dt.date(1970, 1, 1) + dt.timedelta(days=ms // 86_400_000)
        row["hour"] = (ms // 3_600_000) % 24
        out.append(row)
    return out


def ip_number(ip: str):
    m = re.fullmatch(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})", ip or "")
    if not m:
        return None
    parts = [int(x) for x in m.groups()]
    if any(p > 255 for p in parts):
        return None
    return parts[0] * 2**24 + parts[1] * 2**16 + parts[2] * 2**8 + parts[3]


class RangeTable:
    def __init__(self, ranges):
        self.ranges = sorted(ranges)
        self.starts = [r[0] for r in self.ranges]

    def find(self, number):
        if number is None:
            return None
        i = bisect.bisect_right(self.starts, number) - 1
        if i >= 0 and self.ranges[i][0] <= number <= self.ranges[i][1]:
            return self.ranges[i]
        return None


def url_host(url: str) -> str:
    text = url if "://" in url else "http://" + url
    rest = text.split("://", 1)[1]
    return re.split(r"[/:?#]", rest, maxsplit=1)[0]


def source_id(referrer: str, rules, own=("www.shopdemo.test", "m.shopdemo.test")) -> int:
    host = url_host(referrer)
    if host == "" or host in own:
        return 0
    for rule_id, url in rules:
        if host == url or host.startswith(url) or re.fullmatch(url, host):
            return rule_id
    return 2


def ceil_seconds(ms_total: int) -> int:
    return math.floor((ms_total + 999) / 1000)


def with_all(rows, platform_key="platform"):
    """Each row once for its platform and once for 'all'."""
    for r in rows:
        yield r[platform_key], r
        yield "all", r
