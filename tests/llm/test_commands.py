"""End-to-end tests that chain the corpus CLI commands into pipelines."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelmood.llm.commands import main
from reelmood.llm.queries import SURROGATE_KEY_SETTING, vocabulary_path
from reelmood.workspace import session_settings
from tests.llm.support import apply_random_edits, random_text

# The articles and the email address are synthetic.
ARTICLES = {
    1: random_text(200, 1),
    2: apply_random_edits(random_text(200, 1), edits=1, seed=0),
    3: f"{random_text(150, 3)} {random_text(60, 1)}",
    4: f"{random_text(100, 4)} {random_text(30, 40)}",
    5: f"{random_text(100, 5)} e.quill@example.org",
    6: random_text(100, 6).replace(" ", "### "),
}
CLEAN_DOCUMENTS = {doc_id: random_text(60, doc_id) for doc_id in range(100, 170)}


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def read_column_by_id(path, column: str) -> dict:
    table = pq.read_table(path)
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def test_pipeline_converts_web_pages_to_shards_and_sequences(spark, run, tmp_path):
    template = "<nav><a href='/'>Home</a></nav><article><p>{}</p></article><footer>Imprint</footer>"
    pages = [
        {"page_id": n, "html": template.format(text)}
        for n, text in (ARTICLES | CLEAN_DOCUMENTS).items()
    ]
    tables = {
        "pages": [page | {"site": "a"} for page in pages],
        "labels": [{"doc_id": doc_id, "quality": 1} for doc_id in CLEAN_DOCUMENTS],
        "items": [{"item_id": 1, "text": random_text(30, 40)}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / name)

    with session_settings(spark, {SURROGATE_KEY_SETTING: "made up for the test"}):
        for command in (
            "extract-text --pages @pages --output @texts",
            "calibrate-rules --source @texts --labels @labels --cutoffs @cutoffs --stratum site",
            "apply-rules --source @texts --cutoffs @cutoffs --stratum site --output @good",
            "deduplicate --source @good --threshold 0.85 --output @distinct",
            "remove-passages --source @distinct --output @cut",
            "decontaminate --source @cut --benchmark @items --output @clean",
            "pseudonymise --source @clean --output @final",
            "shard --source @final --location @shards --shards 3",
            "shard --source @final --location @shards --shards 4",
            f"pack --source @final --tokenizer {vocabulary_path()} --end-id 1 --output @packed",
        ):
            assert run(command) == 0

    texts = read_column_by_id(tmp_path / "final", "text")
    assert texts == CLEAN_DOCUMENTS | {
        1: ARTICLES[1],
        3: random_text(150, 3) + " ",
        5: texts[5],
    }
    assert texts[5].startswith(random_text(100, 5)) and "quill" not in texts[5]

    old_shards, new_shards = (
        read_column_by_id(tmp_path / f"shards/version={n}", "shard") for n in (1, 2)
    )
    assert set(old_shards) == set(new_shards) == set(texts) and set(
        new_shards.values()
    ) == {0, 1, 2, 3}
    assert (
        sum(old_shards[doc_id] != new_shards[doc_id] for doc_id in texts)
        < len(texts) / 2
    )

    tokenizer = Tokenizer.from_file(vocabulary_path())
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    sequences = pq.read_table(tmp_path / "packed").to_pylist()
    ids = np.concatenate(
        [np.frombuffer(s["ids"], "<u4")[: s["n_tokens"]] for s in sequences]
    )
    assert sorted(ids) == sorted(
        token for encoding in encodings for token in [*encoding.ids, 1]
    )


def test_saved_models_score_new_batch(run, tmp_path):
    def make_batch(doc_ids: range) -> pa.Table:
        # Documents with odd IDs are high quality and use a second synthetic language.
        char_maps = [str.maketrans("", ""), str.maketrans("bdklm", "вгжфц")]
        texts = [random_text(40, n).translate(char_maps[n % 2]) for n in doc_ids]
        labels = {
            "lang": ["xy"[n % 2] for n in doc_ids],
            "quality": [n % 2 for n in doc_ids],
        }
        return pa.table({"doc_id": doc_ids, "text": texts} | labels)

    new_batch = make_batch(range(500, 520))
    pq.write_table(make_batch(range(200)), tmp_path / "first")
    pq.write_table(new_batch.select(["doc_id", "text"]), tmp_path / "later")
    for command in (
        "train-language --source @first --model @languages",
        "train-quality --source @first --labels @first --model @quality",
        "score-quality --source @later --model @quality --output @scored",
        "identify-language --source @scored --model @languages --output @judged",
    ):
        assert run(command) == 0

    predictions = pq.read_table(tmp_path / "judged").sort_by("doc_id")
    assert predictions["lang_pred"].to_pylist() == new_batch["lang"].to_pylist()
    assert predictions["quality_pred"].to_pylist() == new_batch["quality"].to_pylist()
    assert {"lang_score", "lang_accepted", "quality_score"} < set(
        predictions.column_names
    )
    with pytest.raises(AnalysisException, match="already exists"):
        run("score-quality --source @later --model @quality --output @scored")


def test_pseudonymise_fails_without_secret_key(run, tmp_path, capsys):
    assert run("pseudonymise --source @texts --output @final") == 1
    assert SURROGATE_KEY_SETTING in capsys.readouterr().err
    assert not (tmp_path / "final").exists()
