"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

# Null, empty and blank texts, a duplicate row, a null ID, one very long text and one very long word.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "twice the very same row of words"),
    (904, "twice the very same row of words"),
    (None, "a text without any id at all"),
    (905, " ".join(f"w{n}" for n in range(60_000))),
    (906, "ab" * 30_000),
    (907, "Ünï ▁ \0 字 \N{GRINNING FACE} <s> <|endoftext|>"),
]


def documents(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding ``conflicting_columns`` set to 'old' to test column name collisions."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    return docs.selectExpr("*", *(f"'old' AS `{name}`" for name in conflicting_columns))


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ba ke li mo nu ra se ti vo wu"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def shingles(text: str | None, n_words: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("Python", "Pandas", "Arrow"))
