"""Salted joins for skewed keys, such as a large duplicate cluster or a boilerplate phrase.

The right-hand table grows with the corpus, so it cannot be broadcast or fully replicated.
Only its hot-key rows are replicated, once per salt value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.frames import unique_column_name

# Target number of rows per salt value for a hot key.
ROWS_PER_SALT = 10_000

# No key outside the top 1,000 can account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def get_hot_key_salts(
    key_counts: DataFrame, key: Sequence[str], rows: str = "count"
) -> dict[int, int]:
    """Map each hot key's hash to its salt count, given per-key row counts in column ``rows``."""
    max_salts = int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = key_counts.filter(F.col(rows) > ROWS_PER_SALT).select(
        F.xxhash64(*key).alias("hash"), rows
    )
    top_keys = hot_keys.orderBy(F.desc(rows), "hash").take(MAX_HOT_KEYS)
    return {
        key_hash: min(max_salts, -(-count // ROWS_PER_SALT))
        for key_hash, count in top_keys
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    hot_key_salts: Mapping[int, int],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a ``table`` that has few rows per key.

    Rows with a hot key (see :func:`get_hot_key_salts`) or a null key are salted by a hash of
    ``spread_by``. The result matches an unsalted join regardless of which keys are marked hot.
    """
    if how == "inner" and not hot_key_salts:
        return rows.join(table, list(key))
    num_salts = F.lit(1)
    if hot_key_salts:
        key_hash = f"xxhash64({', '.join(key)})"
        hot_hashes = ", ".join(f"{value}L" for value in hot_key_salts)
        salt_map = f"map_from_arrays(array({hot_hashes}), array({', '.join(map(str, hot_key_salts.values()))}))"
        num_salts = F.expr(
            f"IF({key_hash} IN ({hot_hashes}), {salt_map}[{key_hash}], 1)"
        )
    salt_col = unique_column_name(rows, "salt")
    row_hash = F.xxhash64(*spread_by)
    has_key = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in key))
    salted = rows.withColumn(
        salt_col, F.when(has_key, F.pmod(row_hash, num_salts)).otherwise(row_hash)
    )
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
    )
    return salted.join(replicated, [*key, salt_col], how).drop(salt_col)
