"""User-agent enrichment as an ordered rule table compiled to one expression.

Rules are tried top to bottom and the first whose pattern finds a match names
the family; the version is the first group of its version pattern.  The output
depends only on the agent text, so equal agents always get equal values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser rules: (family, detection pattern, version pattern).  Order matters:
# crawlers and in-app agents first, then engines whose tokens other agents copy
# (Edge and Opera carry "Chrome/", Chrome carries "Safari/").
BROWSER_RULES = [
    ("Robot", r"(?i)(bot|crawler|spider)\b", r"(?i)[A-Za-z]*(?:bot|crawler|spider)/(\d+(?:\.\d+)*)"),
    ("App", r"^[A-Za-z]+App/", r"^[A-Za-z]+App/(\d+(?:\.\d+)*)"),
    ("Edge", r"Edg(?:e|A|iOS)?/", r"Edg(?:e|A|iOS)?/(\d+(?:\.\d+)*)"),
    ("Opera", r"OPR/|Opera", r"(?:OPR|Version)/(\d+(?:\.\d+)*)"),
    ("Chrome", r"Chrome/|CriOS/", r"(?:Chrome|CriOS)/(\d+(?:\.\d+)*)"),
    ("Firefox", r"Firefox/|FxiOS/", r"(?:Firefox|FxiOS)/(\d+(?:\.\d+)*)"),
    ("Internet Explorer", r"MSIE |Trident/", r"(?:MSIE |rv:)(\d+(?:\.\d+)*)"),
    ("Safari", r"Version/[\d.]+.*Safari/", r"Version/(\d+(?:\.\d+)*)"),
    ("Mobile Safari", r"(?:iPhone|iPad|iPod).*AppleWebKit", r"OS (\d+(?:_\d+)*)"),
]

# Operating-system rules: (family, detection pattern, version pattern, name prefix).
# os_version is the full system name: the prefix followed by the version found.
OS_RULES = [
    ("Windows", r"Windows NT", r"Windows NT (\d+(?:\.\d+)*)", "Windows NT "),
    ("Windows", r"Windows", r"Windows ([\w.]+)", "Windows "),
    ("iOS", r"(?:iPhone|iPad|iPod)", r"OS (\d+(?:_\d+)*)", "iOS "),
    ("Android", r"Android", r"Android (\d+(?:\.\d+)*)", "Android "),
    ("Mac OS X", r"Mac OS X", r"Mac OS X (\d+(?:[._]\d+)*)", "Mac OS X "),
    ("Linux", r"Linux", r"$^", "Linux"),
]


def _version(agent: Column, pattern: str) -> Column:
    found = F.regexp_extract(agent, pattern, 1)
    return F.when(found != "", F.translate(found, "_", "."))


def _app_name(agent: Column) -> Column:
    return F.regexp_extract(agent, r"^([A-Za-z]+App)/", 1)


def _first_rule(agent: Column, rules: list[tuple[str, Column, Column]]) -> Column:
    """``family, version`` by the first rule whose pattern is found, so that each pattern is tried once for both."""
    expr = F
    for detect, family, version in rules:
        expr = expr.when(agent.rlike(detect), F.struct(family.alias("family"), version.alias("version")))
    return expr


def browser(agent: Column) -> Column:
    """``family, version`` of the browser."""
    return _first_rule(agent, [(detect, _app_name(agent) if family == "App" else F.lit(family), _version(agent, version))
                               for family, detect, version in BROWSER_RULES])


def operating_system(agent: Column) -> Column:
    """``family, version`` of the operating system; the version is its full name."""
    rules = []
    for family, detect, version, prefix in OS_RULES:
        found = _version(agent, version)
        name = F.when(found.isNotNull(), F.concat(F.lit(prefix), found)).otherwise(F.lit(prefix.strip()))
        rules.append((detect, F.lit(family), name))
    return _first_rule(agent, rules)


def user_agent_columns(agent: Column) -> dict[str, Column]:
    """browser, browser_version, os, os_version for an agent column.

    The column must already be NULL for absent or blank agents (as the event
    fields are); the rules then read it directly, once per rule.
    """
    found, system = browser(agent), operating_system(agent)
    return {
        "browser": found["family"],
        "browser_version": found["version"],
        "os": system["family"],
        "os_version": system["version"],
    }
