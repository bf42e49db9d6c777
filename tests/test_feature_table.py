"""Test the feature table's catalog metadata, quarantine tables, failure recovery and replays."""

import pytest

from reelmood.errors import KeyViolationError, TableNotFoundError
from reelmood.jobs.features import DESCRIPTION, FeatureTable, build_feature_table
from reelmood.jobs.history import FeatureHistory
from reelmood.plans import scratch
from reelmood.plans.corpus import take_reviews
from reelmood.sources import tables
from reelmood.sources.tables import KeyedTable
from reelmood.workspace import session_settings
from tests.support import Stop, at, make_input_df, get_physical_plan, tuples

REVIEWS = [
    {"review_id": 1, "split": "train", "text": b"good good plot", "label": 1},
    {"review_id": 1, "split": "train", "text": b"good good plot", "label": 1},
    {"review_id": 2, "split": "train", "text": None, "label": 7},
    {"review_id": 3, "split": "train", "text": b"lost lost lost \xff", "label": 0},
    {"review_id": 4, "split": "test", "text": b"other other other", "label": 0},
]


def edit(edit_id, review_id, text=None, split="train"):
    return {
        "edit_id": edit_id,
        "review_id": review_id,
        "is_deleted": text is None,
        "split": split,
        "text": text,
        "edited_at": at(),
    }


def get_sequence_prefixes(table):
    return [
        (key, ids[:3])
        for key, ids in tuples(table.read(), "review_id", "padded_sequences")
    ]


@pytest.fixture
def table(spark, tmp_path, lexicon):
    feature_table = FeatureTable(spark, str(tmp_path), scratch.unique_table_name(spark))
    feature_table.refresh(make_input_df(spark, "reviews", REVIEWS), lexicon)
    return feature_table


def test_refresh_publishes_table_with_primary_key_and_quarantines_invalid_utf8(
    spark, table
):
    assert get_sequence_prefixes(table) == [(1, [2, 2, 3]), (2, [0, 0, 0])]
    assert tuples(table.vocabulary()) == [
        ("<OOV>", 1, None),
        ("good", 2, 2),
        ("plot", 3, 1),
    ]
    quarantined_df = table.quarantined_reviews.read()
    assert tuples(quarantined_df, "review_id", "text") == [(3, REVIEWS[3]["text"])]

    assert spark.catalog.getTable(table.name).description == DESCRIPTION
    assert ("primary_key", "review_id") in tuples(
        spark.sql(f"SHOW TBLPROPERTIES {table.name}")
    )
    assert tuples(spark.table(f"spark_catalog.{table.name}")) == tuples(table.read())

    table.drop()
    assert not spark.catalog.tableExists(table.name)
    reopened = FeatureTable.open(spark, table.location)
    assert tuples(reopened.examples(), "review_id") == [(1,)]
    assert get_sequence_prefixes(reopened) == [(1, [2, 2, 3]), (2, [0, 0, 0])]


def test_open_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(TableNotFoundError):
        FeatureTable.open(spark, str(tmp_path))


def test_rejected_or_interrupted_refresh_leaves_table_unchanged(
    spark, table, lexicon, stop_after
):
    def take_snapshot():
        return [
            *map(
                tuples,
                (table.read(), table.vocabulary(), table.quarantined_reviews.read()),
            )
        ]

    before = take_snapshot()
    null_key_row = {"split": "train", "text": b"new words"}
    conflicting_rows = (REVIEWS[0] | {"label": 0}, null_key_row | {"review_id": 2})
    for rows in ([null_key_row], *([*REVIEWS, row] for row in conflicting_rows)):
        with pytest.raises(KeyViolationError):
            table.refresh(make_input_df(spark, "reviews", rows), lexicon)
    stop_after(FeatureTable, "_encoder")
    with pytest.raises(Stop):
        table.refresh(
            make_input_df(spark, "reviews", [null_key_row | {"review_id": 9}]), lexicon
        )
    assert take_snapshot() == before


def test_read_after_merge_does_not_shuffle_base_table(
    spark, table, lexicon, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGES", 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.apply_edits(
            make_input_df(spark, "review_edits", [edit(1, 1, b"plot")]), lexicon
        )
        assert "BroadcastHashJoin" in get_physical_plan(table.read())
        assert "SortMergeJoin" not in get_physical_plan(table.read())
        table.apply_edits(make_input_df(spark, "review_edits", [edit(2, 2)]), lexicon)
        assert "Exchange" not in get_physical_plan(table.read())
    assert get_sequence_prefixes(table) == [(1, [3, 0, 0])]


def test_scratch_table_names_are_unique_within_one_database(spark):
    names = [scratch.unique_table_name(spark).split(".") for _ in range(2)]
    assert names[0][0] == names[1][0] and names[0][1] != names[1][1]


def test_feature_history_supports_point_in_time_reads(spark, tmp_path, lexicon):
    original = {
        "review_id": 1,
        "split": "train",
        "text": b"good",
        "label": 1,
        "received_at": at(),
    }
    edits_by_day = {
        1: edit(5, 1, b"bad"),
        2: edit(4, 1, b"old"),
        3: edit(6, 1),
        4: edit(7, 1, b"good"),
    }
    edits = [
        change | {"received_at": at(days=day)} for day, change in edits_by_day.items()
    ]
    # Out-of-order edits: every second edit of review 2 arrives after a newer one.
    edits += [
        edit(100 + (n ^ 1), 2, b"") | {"received_at": at(days=9 + n)}
        for n in range(2_000)
    ]
    history = FeatureHistory(spark, str(tmp_path), scratch.unique_table_name(spark))
    duplicated_edits_df = make_input_df(spark, "review_edits", edits * 2)
    history.rebuild(
        make_input_df(spark, "reviews", [original]), duplicated_edits_df, lexicon
    )
    assert tuples(
        history.read(), "valid_from", "valid_to", "edit_id", "sentiment_compound"
    ) == [
        (at(), at(days=1), None, 0.4404),
        (at(days=1), at(days=3), 5, -0.5423),
        (at(days=4), None, 7, 0.4404),
        *((at(days=9 + n), at(days=11 + n), 101 + n, 0) for n in range(0, 1_998, 2)),
        (at(days=2_007), None, 2_099, 0),
    ]
    assert [tuples(history.as_of(at(days=n)), "edit_id") for n in (-1, 1, 3)] == [
        [],
        [(5,)],
        [],
    ]


def test_interrupted_merge_can_be_retried(spark, table, lexicon, stop_after):
    rows = [edit(1, 1, b"plot new"), edit(2, 2, b"\xc3"), edit(3, 4, b"good")]
    edits_df = make_input_df(spark, "review_edits", rows)
    before = get_sequence_prefixes(table)
    stop_after(KeyedTable, "merge", calls=2)
    with pytest.raises(Stop):
        table.apply_edits(edits_df, lexicon)
    assert get_sequence_prefixes(table) == before

    table.apply_edits(edits_df, lexicon)
    assert get_sequence_prefixes(table) == [(1, [3, 1, 0]), (4, [2, 0, 0])]
    assert tuples(table.quarantined_edits.read(), "edit_id", "text") == [(2, b"\xc3")]
    table.compact()
    assert get_sequence_prefixes(table) == [(1, [3, 1, 0]), (4, [2, 0, 0])]


def test_stale_edits_are_ignored_after_refresh(spark, table, lexicon):
    newer_edits_df = make_input_df(
        spark, "review_edits", [edit(8, 1), edit(9, 2, b"fresh")]
    )
    table.refresh(
        make_input_df(spark, "reviews", REVIEWS), lexicon, edits=newer_edits_df
    )
    table.apply_edits(
        make_input_df(spark, "review_edits", [edit(1, 1, b"back"), edit(2, 2)]), lexicon
    )
    assert get_sequence_prefixes(table) == [(2, [2, 0, 0])]


def test_trial_build_uses_first_reviews(spark, tmp_path, awkward_dir):
    table_name = scratch.unique_table_name(spark)
    trial_table = build_feature_table(
        spark, awkward_dir, str(tmp_path), table_name, trial_size=100
    )
    first_reviews_df = take_reviews(spark, awkward_dir)
    assert tuples(trial_table.read(), "review_id") == tuples(
        first_reviews_df, "review_id"
    )
