"""Test that salting spreads hot keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F

from reelmood.llm import frames, skew
from reelmood.llm.jaccard import drop_near_duplicates
from reelmood.llm.passages import repeated_passages
from reelmood.llm.skew import get_hot_key_salts, salted_join
from reelmood.llm.surrogates import replace_personal_data
from reelmood.workspace import session_settings
from tests.llm.support import (
    assert_extra_columns_preserved,
    corpus,
    make_edge_case_documents,
    random_text,
)
from tests.support import get_physical_plan, tuples


@pytest.fixture(autouse=True)
def everything_is_hot_and_heavy(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_and_null_keys_and_matches_unsalted_join(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(900).selectExpr("id", key_expr, "'mine' AS salt")
    lookup_df = spark.range(600).selectExpr("id AS key", "-id AS value")
    hot_key_salts = get_hot_key_salts(skewed_df.groupBy("key").count(), ["key"])
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            skewed_df, lookup_df, ["key"], hot_key_salts, ["id"], how
        )
        actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = skewed_df.join(lookup_df, "key", how).collect()
    assert len(actual) == len(expected) and {row[:-1] for row in actual} == set(
        map(tuple, expected)
    )
    for key in (0, None) if how == "left" else (0,):
        assert len({row.task for row in actual if row.key == key}) >= 4


def test_drops_near_duplicates_with_many_copies_and_empty_texts(spark):
    texts = [random_text(100, 1)] * 12 + [random_text(100 + n, 1) for n in range(1, 9)]
    texts += [None, "", random_text(100, 2), None, ""]
    docs = make_edge_case_documents(
        spark, [(n, text, None, None, None) for n, text in enumerate(texts)]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        "salt" in get_physical_plan(deduplicated_df)
        and deduplicated_df.columns == docs.columns
    )
    assert tuples(deduplicated_df, "doc_id") == [(n,) for n in (0, 20, 21, 22, 23, 24)]
    assert_extra_columns_preserved(deduplicated_df)


def test_detects_passage_shared_by_all_documents(spark):
    texts = [f"{random_text(60, 0)} own{n}" for n in range(10)]
    passages = repeated_passages(corpus(spark, texts + texts[:1] * 6))
    spans = tuples(passages, "doc_id", "source_doc_id", "start_word", "end_word")
    assert spans == [(n, 0, 0, 60 if n < 10 else 61) for n in range(1, 16)]


def test_pseudonymizes_email_shared_by_all_documents(spark):
    # The email address and the key are dummy values.
    pseudonymized_df = replace_personal_data(
        corpus(spark, ["Write to kim@example.org"] * 20), b"made up"
    )
    texts = [row.text for row in pseudonymized_df.collect()]
    assert len(texts) == 20 and len(set(texts)) == 1 and "kim@example" not in texts[0]
