"""Filter a large set of mostly unique hash keys to those shared by multiple documents.

Counting the keys and joining the counts back would shuffle every key twice; this needs only one
shuffle. Hot keys do not cause skew: each chunk of texts sends one representative document per key
for comparison with other chunks. The rest are already known to share the key, so they are salted.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY_COLUMNS = "key bigint, holder bigint, lane bigint, is_shared boolean"


def build_key_batch(
    keys: np.ndarray, doc_ids: np.ndarray, **payload: np.ndarray
) -> pa.RecordBatch:
    """Build one chunk's record batch: ``KEY_COLUMNS`` followed by integer ``payload`` columns."""
    codes, unique_keys = pd.factorize(keys)
    representatives = np.empty(len(unique_keys), np.int64)
    representatives[codes] = doc_ids
    needs_salt = doc_ids != representatives[codes]
    is_shared = np.zeros(len(unique_keys), bool)
    is_shared[codes[needs_salt]] = True
    columns = {
        "key": keys.view(np.int64),
        "holder": doc_ids,
        "lane": np.where(needs_salt, doc_ids | 1, 0),
        "is_shared": is_shared[codes],
    }
    return pa.record_batch(
        columns | {name: v.astype(np.int32) for name, v in payload.items()}
    )


def filter_shared_keys(keys_df: DataFrame) -> DataFrame:
    """Keep rows from :func:`build_key_batch` whose key is in at least two documents corpus-wide."""
    key_window = Window.partitionBy("key", "lane")
    has_multiple_docs = F.min("holder").over(key_window) != F.max("holder").over(
        key_window
    )
    flagged_df = keys_df.withColumn("is_shared", F.col("is_shared") | has_multiple_docs)
    return flagged_df.where("is_shared").drop("lane", "is_shared")
