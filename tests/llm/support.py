"""Synthetic documents and helpers for the corpus operator tests."""

import random
import re
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.sources.inputs import SCHEMAS
from reelmood.workspace import create_small_df

VOCABULARY = ["".join(parts) for parts in product(*["bdklmnrst", "aeiou"] * 2)]

# Names that collide with the operators' intermediate or output columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "a.b count digest edit fields found holder Key label lane length name node original quality "
    "region row scale score shard size spans start stratum text_hash value words"
).split()


def random_text(num_words: int, seed: int) -> str:
    """Generate random words. Texts from different seeds share no long word sequence."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def apply_random_edits(text: str, edits: int, seed: int) -> str:
    """Apply ``edits`` random word insertions, deletions or substitutions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        pos, (num_removed, num_added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_removed] = rng.choices(VOCABULARY, k=num_added)
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_edit_distance_row(pattern, text, anchored: bool) -> list[int]:
    """Return the last row of the standard Levenshtein distance matrix."""
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for i, expected in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, actual in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (expected != actual), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row


def corpus(spark, texts) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return create_small_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(3)


def stored(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


LONG_TEXT = random_text(120_000, seed=-1)

EDGE_CASE_ROWS = [
    (1, random_text(80, 1001), "en", "a", 399),
    (1, random_text(80, 1001), "en", "a", 399),
    (2, random_text(80, 1001), None, None, None),
    (3, None, "en", "a", None),
    (4, "", "en", "a", 0),
    (5, " \t\n\r", None, "a", 4),
    (6, LONG_TEXT, "de", "b", len(LONG_TEXT)),
    (7, random_text(70, 1002), "de", "b", 349),
    (7, random_text(70, 1003), "de", "b", 349),
    (8, "x" * 100_000 + " É ß 😀\0", "fr", "b", 100_007),
    (None, random_text(70, 1002), "de", "b", 349),
    (None, None, None, None, None),
]


def make_edge_case_documents(spark, rows=EDGE_CASE_ROWS) -> DataFrame:
    """Create documents with nulls, empty and long texts, duplicates and conflicting column names."""
    docs = create_small_df(spark, rows, SCHEMAS["documents"]).repartition(3)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(df: DataFrame, *replaced_cols: str) -> None:
    """Assert that column names are unique and extra columns not in ``replaced_cols`` are unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    table = df.toArrow()
    for name in set(CONFLICTING_COLUMNS) - set(replaced_cols):
        assert set(table[name].to_pylist()) == {name}
