"""Test broadcast thresholds, salted joins and as-of lookups."""

from pyspark.sql import functions as F

from reelmood.operators import joins
from reelmood.workspace import session_settings, create_small_df
from tests.support import assert_same_rows, at, make_lexicon, get_physical_plan, tuples

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_broadcast_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        for row_count, strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
            lookup_df = joins.broadcast_if_small(spark.range(row_count))
            assert strategy in get_physical_plan(spark.range(100).join(lookup_df, "id"))


def test_broadcast_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    cases = {"repeat('é', 25)": True, "repeat('é', 26)": False, "string(NULL)": True}
    for value_expr, should_broadcast in (cases | {"sequence(1, 99)": False}).items():
        lookup_df = joins.broadcast_if_small(
            spark.range(2).selectExpr("id", f"{value_expr} AS value")
        )
        with session_settings(spark, SHUFFLE_JOIN_CONF):
            assert (
                "BroadcastHashJoin"
                in get_physical_plan(spark.range(100).join(lookup_df, "id"))
            ) == should_broadcast
    assert make_lexicon(spark, {"a" * 100: 1.0}).words.is_small
    assert not make_lexicon(spark, {"a" * 101: 1.0}).words.is_small


def test_salted_lookup_balances_hot_and_null_keys_and_matches_left_join(spark):
    fact_df = spark.range(36_000).selectExpr(
        "id", "array(7, NULL, id)[id % 3] AS review"
    )
    dimension_df = spark.range(20_000).selectExpr("id AS review", "-id AS value")
    hot_keys = joins.find_hot_keys(fact_df, "review")
    assert hot_keys == [7]
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = joins.salted_lookup(fact_df, dimension_df, "review", "id", hot_keys)
        assert_same_rows(joined_df, fact_df.join(dimension_df, "review", "left"))
        max_partition_rows = (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .selectExpr("max(count)")
            .first()[0]
        )
    assert max_partition_rows < 36_000 / 8 * 1.5


def test_large_dimension_join_distributes_keys_across_partitions(spark):
    fact_df = spark.range(36_000).selectExpr("id", "array(7, NULL, id)[id % 3] AS word")
    dimension_df = spark.range(20_000).selectExpr("id AS word", "-id AS value")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = joins.Dimension(dimension_df, is_small=False).join_to(
            fact_df, ["word"], spread_by=["id"]
        )
        assert_same_rows(joined_df, fact_df.join(dimension_df, "word", "left"))
        key_partitions = set(tuples(joined_df.select("word", F.spark_partition_id())))
    assert sum(word == 7 for word, _ in key_partitions) > 3


def test_as_of_lookup_uses_highest_change_id_at_or_before_event_time(spark):
    history = [
        ("m", 1, at(), "a"),
        ("m", 3, at(days=20), "c"),
        ("m", 2, at(days=30), "b"),
    ]
    history += [("m", 5, at(days=40), "e"), ("m", 4, at(days=40), "d")]
    schema = "key string, change_id int, changed_at timestamp, setting string"
    changes_df = create_small_df(spark, history, schema)
    expected = [
        ("m", at(microseconds=-1), None),
        ("m", at(), "a"),
        ("m", at(days=20, microseconds=-1), "a"),
        ("m", at(days=35), "c"),
        ("m", at(days=40), "e"),
        ("m", at(days=4000), "e"),
        ("other", at(days=35), None),
    ]
    events_df = create_small_df(
        spark, [row[:2] for row in expected], "key string, seen_at timestamp"
    )
    result_df = joins.as_of_lookup(events_df, changes_df, "key", "seen_at", "then")
    assert tuples(result_df) == expected
    assert "NestedLoop" not in get_physical_plan(result_df)
