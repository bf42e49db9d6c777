"""Test corpus operators with invalid UTF-8 and broadcasts disabled, and check scratch cleanup."""

from pathlib import Path

import pytest

from reelmood.llm import frames, quality_rules
from reelmood.llm.decontamination import drop_contaminated
from reelmood.llm.jaccard import drop_near_duplicates
from reelmood.llm.packing import pack_documents
from reelmood.llm.passages import remove_passages, repeated_passages
from reelmood.llm.queries import vocabulary_path
from reelmood.llm.surrogates import replace_personal_data
from reelmood.operators import joins
from reelmood.workspace import session_settings, get_shared_root
from tests.llm.support import corpus, random_text
from tests.support import get_physical_plan, tuples


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_operators_handle_invalid_utf8_without_broadcast_joins(
    spark, without_broadcasts
):
    # The email address is fictitious, and the 0xFF byte is intentionally invalid UTF-8.
    valid_df = corpus(
        spark,
        [random_text(99, 1), random_text(100, 1), f"{random_text(60, 2)} a@b.org"],
    )
    docs = valid_df.selectExpr("doc_id", "string(X'FF20') || text AS text")

    deduplicated_df = drop_near_duplicates(docs)
    pseudonymized_df = replace_personal_data(docs, b"made up")
    assert "Broadcast" not in get_physical_plan(deduplicated_df) + get_physical_plan(
        pseudonymized_df
    )
    assert tuples(deduplicated_df, "doc_id") == [(0,), (2,)]
    assert tuples(pseudonymized_df.exceptAll(docs), "doc_id") == [(2,)]
    cleaned_df = remove_passages(docs, repeated_passages(docs))
    assert tuples(
        quality_rules.add_quality_metrics(cleaned_df), "doc_id", "n_words"
    ) == [(0, 100), (1, 1), (2, 62)]
    benchmark = docs.filter("doc_id = 0").toDF("item_id", "text")
    assert tuples(drop_contaminated(docs, benchmark), "doc_id") == [(2,)]
    assert pack_documents(docs, vocabulary_path(), end_id=1).count() == 3

    scratch_dir = Path(get_shared_root(spark).removeprefix("file:")) / "reelmood"
    assert any(scratch_dir.iterdir()) and not any(scratch_dir.glob("*_steps_*"))
