"""Test that every corpus pipeline stage is reflected in the packed sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelmood.errors import ReelmoodError
from reelmood.llm.queries import SURROGATE_KEY_SETTING, vocabulary_path
from reelmood.workspace import materialize, session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
)
from tests.support import tuples, write_inputs

# The email address is fictitious.
TEXTS = {
    10: random_text(300, 1),
    11: random_text(300, 2).replace(" ", "### "),
    12: apply_random_edits(random_text(300, 1), edits=2, seed=0),
    13: f"{random_text(100, 3)} {apply_random_edits(random_text(30, 4), edits=3, seed=0)}",
    14: f"{random_text(100, 5)} Mrs. Elizabeth Quill, e.quill@example.org",
}
CLEAN_DOCUMENTS = {doc_id: random_text(60, doc_id) for doc_id in range(100, 200)}
ROWS = [
    (doc_id, text, "en", "a", len(text))
    for doc_id, text in (TEXTS | CLEAN_DOCUMENTS).items()
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1], "text": [random_text(30, 4)]}),
        data_dir / "benchmark.parquet",
    )
    documents = [
        dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row)) for row in ROWS
    ]
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in CLEAN_DOCUMENTS]
    return write_inputs(data_dir, documents=documents, labels=labels)


def test_pipeline_applies_every_stage(spark, tables, monkeypatch, tmp_path):
    stage_outputs = []

    def spy_materialize(df, name):
        stage_outputs.append(materialize(df, name))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    with pytest.raises(ReelmoodError, match="private key"):
        corpus_pipeline.main([tables, f"{tmp_path}/sequences"])
    with session_settings(spark, {SURROGATE_KEY_SETTING: "made up for the test"}):
        corpus_pipeline.main([tables, f"{tmp_path}/sequences"])
    segments = stage_outputs[-1]
    sequences = spark.read.parquet(f"{tmp_path}/sequences")
    assert tuples(sequences.groupBy().sum("n_tokens")) == tuples(
        segments.groupBy().sum("length")
    )
    retained_ids = [
        {doc_id for (doc_id,) in tuples(df, "doc_id")} for df in stage_outputs
    ]
    dropped_ids = [set(TEXTS | CLEAN_DOCUMENTS) - doc_ids for doc_ids in retained_ids]
    assert dropped_ids == [{11}, {11, 12}, *[{11, 12, 13}] * 3]

    (pseudonymized,) = [
        r
        for r in stage_outputs[3].collect()
        if r.text != (TEXTS | CLEAN_DOCUMENTS)[r.doc_id]
    ]
    assert "quill" not in pseudonymized.text.lower() and pseudonymized.n_chars == len(
        pseudonymized.text
    )
    token_bytes = b"".join(
        ids for _, ids in tuples(segments.filter("doc_id = 14"), "start", "ids")
    )
    expected = Tokenizer.from_file(vocabulary_path()).encode(pseudonymized.text).ids
    assert np.frombuffer(token_bytes, "<u4").tolist() == [*expected, 1]


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tables, number):
    (name, stage), docs = corpus_pipeline.STAGES[number], make_edge_case_documents(
        spark
    )
    result = materialize(stage(spark, docs, tables), name)
    if name == "packing":
        assert result.filter("start = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result.dtypes == docs.dtypes
        assert result.count() == (7, 9, 12, 12)[number]
    assert stage(spark, make_edge_case_documents(spark, []), tables).count() == 0
