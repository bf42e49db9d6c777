"""Check that corpus queries with exact results match their DuckDB reference SQL."""

import pytest

from reelmood.llm import queries, queries_sql
from tests.llm.support import apply_random_edits, random_text
from tests.support import assert_same_rows, run_sql, write_inputs

STATEMENTS = {
    queries.similar_documents: queries_sql.SIMILAR_DOCUMENTS,
    queries.rule_verdicts: queries_sql.RULE_VERDICTS,
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Synthetic edge-case documents, where every labelled document has a null language."""
    texts = [random_text(60, seed) for seed in range(80)]
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in range(len(texts))]
    texts += [
        None,
        "",
        " \t\x0b\r\n",
        "One Two",
        "one\ttwo\n",
        "É",
        "é",
        "a a a a",
        "a\n\na\n a",
    ]
    texts += [
        texts[0],
        texts[1].upper(),
        texts[2].replace(" ", "# "),
        f"{texts[3]}\n" * 3,
    ]
    texts += [
        apply_random_edits(random_text(200, 100), edits, seed=edits)
        for edits in range(9)
    ]
    documents = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    documents.append({"doc_id": -1, "text": texts[1].upper(), "lang": "de"})
    return write_inputs(
        tmp_path_factory.mktemp("odd"), documents=documents, labels=labels
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(data_dir, STATEMENTS[query])
    assert_same_rows(query(spark, data_dir), expected)
