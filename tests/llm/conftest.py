import pytest
from pyspark.sql import DataFrame, SparkSession


FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, size bigint, key string, words string, text_hash string, row int"
PROSE = ("The mill stands by the river where the road bends north and every autumn the farmers bring their grain in carts "
         "because its old wheel still turns faster than any engine they could afford to buy or borrow from the town below")


def varied(n: int, words: int = 60) -> str:
    """Invented prose that differs for every n."""
    base = PROSE.split()
    return " ".join(f"{base[(n * 7 + i * (1 + n % 5)) % len(base)]}{(n * 31 + i) % 97 if i % 3 else ''}" for i in range(words))


def table(spark: SparkSession, rows: list[tuple], first_columns: int = 5) -> DataFrame:
    """Documents with further columns whose names the operators also use inside."""
    padded = [(*row, *[None] * (first_columns - len(row)), 7, "k", "w", "h", 3) for row in rows]
    return spark.createDataFrame(padded, FIELDS)


ODD_ROWS = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \t\n ", "en", "a"), (4, "word", None, "b"), (None, "no id here", "en", None),
    (5, varied(5), "en", "a"), (5, varied(5), "en", "a"), (5, varied(6), "en", "b"), (6, "x" * 30_000, "en", "b"), (7, varied(7, 20_000), "en", None),
    (8, "é中\U0001f642 café \x0b\x1c end", "fr", "c"),
]


@pytest.fixture()
def odd_docs(spark):
    return table(spark, ODD_ROWS)


@pytest.fixture()
def no_docs(spark):
    return table(spark, [])
