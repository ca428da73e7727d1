"""Application-log jobs: rating events embedded in log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmetrics.functions.text import strip_ws

PRODUCT_PREFIX = "PRODUCT_RATING_PREFIX:"
MOVIE_PREFIX = "MOVIE_RATING_PREFIX:"
RATING_EVENT_COLUMNS = ["msg_offset", "domain", "user_id", "item_id", "score", "rated_at"]


def _first_prefix(value: Column) -> tuple[Column, Column]:
    """(domain, text after the first rating prefix) of a log line; NULLs when neither occurs."""
    p = F.instr(value, PRODUCT_PREFIX)
    m = F.instr(value, MOVIE_PREFIX)
    product_first = (p > 0) & ((m == 0) | (p < m))
    movie_first = (m > 0) & ~product_first
    domain = F.when(product_first, F.lit("product")).when(movie_first, F.lit("movie"))
    rest = F.when(product_first, F.substr(value, p + len(PRODUCT_PREFIX))).when(
        movie_first, F.substr(value, m + len(MOVIE_PREFIX))
    )
    return domain, rest


def parse_rating_events(log: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines holding a rating prefix, with the parsed fields and ``valid``.

    The text after the first prefix is stripped and must split on ``|`` into
    exactly four fields: integer user, integer item, numeric score, integer epoch
    seconds.
    """
    domain, rest = _first_prefix(F.col(value_col))
    staged = log.select("*", domain.alias("domain"), F.split(strip_ws(rest), r"\|", -1).alias("_f"))
    staged = staged.where(F.col("domain").isNotNull())

    def field(i):
        return F.try_element_at(F.col("_f"), F.lit(i))

    def integer(i):
        return F.when(field(i).rlike(r"^[+-]?\d+\z"), field(i).try_cast("bigint"))

    score_text = field(3)
    score = F.when(score_text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), score_text.try_cast("double"))
    staged = staged.select(
        "*", integer(1).alias("user_id"), integer(2).alias("item_id"), score.alias("score"), integer(4).alias("rated_at")
    )
    valid = (F.size("_f") == 4) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & \
        F.col("score").isNotNull() & F.col("rated_at").isNotNull()
    return staged.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_f")


def extract_ratings(log: DataFrame) -> DataFrame:
    """Accepted rating events: msg_offset, domain, user_id, item_id, score, rated_at."""
    return parse_rating_events(log).where("valid").select(*RATING_EVENT_COLUMNS)


def rejected_rating_lines(log: DataFrame) -> DataFrame:
    return parse_rating_events(log).where(~F.col("valid")).select("msg_offset", "value")
