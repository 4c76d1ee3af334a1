"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "owner keep size high low count row copies stripe component spans guess group ids a b with.dot".split()


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs, with ``CONFLICTING_COLUMNS`` added."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(3)
    )


def by_id(rows) -> dict[int, str]:
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    texts = {}
    for doc_id, text in rows:
        if doc_id is not None:
            texts[doc_id] = max(texts.get(doc_id, ""), text or "")
    return texts


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\n\r"),
    (-4, "one"),
    (-5, "Ünïcode ÀÉ 漢字 🙂 and more\x00 of it"),
    (-6, random_text(6, 60_000)),
    (-7, "x" * 300_000),
    (-8, "a repeated row of text"),
    (-8, "a repeated row of text"),
    (-9, "one id with two texts"),
    (-9, "one id with a second text"),
    (-10, None),
    (None, "a row without an id"),
    (2**62, "ONE"),
]
