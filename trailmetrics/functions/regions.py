"""Split a Chinese IP-location text into country, province and city.

Rules, first match wins; rules 1-5 set the country to 中国:
  1. text containing 局域网 (LAN) gives the configured LAN province, city unknown;
  2. 省 after the first character: province through the first 省, city after it
     through the next 市;
  3. prefix 内蒙 gives 内蒙古自治区 and the city from the 4th character through 市;
     prefixes 广西 西藏 宁夏 新疆 keep those two characters, city from the 3rd
     character through 市;
  4. prefixes 上海 北京 天津 重庆 gain 市, city from the 4th character through 区,
     failing that through 县;
  5. prefixes 香港 澳门 gain 特别行政区;
  6. anything else, foreign countries included, is unknown in all three parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
CHINA = "中国"
LAN_MARK = "局域网"
DEFAULT_LAN_PROVINCE = "上海市"
# Autonomous regions written with a three-character short name (skip 3) and two-character ones (skip 2).
LONG_REGION_PREFIX = "内蒙"
LONG_REGION_NAME = "内蒙古自治区"
SHORT_REGIONS = ["广西", "西藏", "宁夏", "新疆"]
MUNICIPALITIES = ["上海", "北京", "天津", "重庆"]
SPECIAL_REGIONS = ["香港", "澳门"]


def _through(text: Column, mark: str) -> Column:
    """Text from the start through the first ``mark``; NULL when absent."""
    found = F.regexp_extract(text, f"^(.*?{mark})", 1)
    return F.when(found != "", found)


def _from_char(text: Column, position: int) -> Column:
    return F.substring(text, position, 1 << 20)


def split_location(location: Column, lan_province: str = DEFAULT_LAN_PROVINCE) -> Column:
    """struct(country, province, city) for a location text, ``unknown`` for missing parts."""
    loc = F.coalesce(location, F.lit(""))
    prov_pos = F.instr(loc, "省")
    two = F.substring(loc, 1, 2)

    is_lan = F.instr(loc, LAN_MARK) > 0
    has_province = prov_pos > 1
    is_long_region = loc.startswith(LONG_REGION_PREFIX)
    is_short_region = two.isin(SHORT_REGIONS)
    is_municipality = two.isin(MUNICIPALITIES)
    is_special = two.isin(SPECIAL_REGIONS)

    province = (
        F.when(is_lan, F.lit(lan_province))
        .when(has_province, F.substring(loc, 1, prov_pos))
        .when(is_long_region, F.lit(LONG_REGION_NAME))
        .when(is_short_region, two)
        .when(is_municipality, F.concat(two, F.lit("市")))
        .when(is_special, F.concat(two, F.lit("特别行政区")))
    )
    after_province = F.substring(loc, prov_pos + 1, 1 << 20)
    city_rest = _from_char(loc, 4)
    city = (
        F.when(is_lan, F.lit(None).cast("string"))
        .when(has_province, _through(after_province, "市"))
        .when(is_long_region, _through(_from_char(loc, 4), "市"))
        .when(is_short_region, _through(_from_char(loc, 3), "市"))
        .when(is_municipality, F.coalesce(_through(city_rest, "区"), _through(city_rest, "县")))
    )
    matched = is_lan | has_province | is_long_region | is_short_region | is_municipality | is_special
    return F.struct(
        F.when(matched, F.lit(CHINA)).otherwise(F.lit(UNKNOWN)).alias("country"),
        F.coalesce(province, F.lit(UNKNOWN)).alias("province"),
        F.coalesce(city, F.lit(UNKNOWN)).alias("city"),
    )
