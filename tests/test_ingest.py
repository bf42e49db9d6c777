"""Test upload parsing, corpus loading and file imports, using deliberately malformed lines."""

import csv
import json
import random

import pytest

from reelmood.errors import KeyViolationError, ReelmoodError
from reelmood.jobs.ingest import Corpus, import_files
from reelmood.plans.corpus import review_ids, review_ingest, upload_audit
from reelmood.plans.streams import stream_review_ingest
from reelmood.sources.imports import (
    CorpusColumns,
    read_lexicon_lines,
    read_reviews_from_folders,
)
from reelmood.sources.inputs import read_input
from reelmood.sources.lexicon import parse_valences
from reelmood.sources.uploads import parse_uploads
from tests.support import at, make_input_df, get_physical_plan, tuples, write_inputs

VALID_UPLOAD_LINE = r'{"review_id": 71, "split": "test", "text": "\u00e9\n\"", "label": -1, "x": [1.5, {}]}'


def make_uploads(spark, lines: dict[int, str]):
    rows = [
        {"line_id": n, "file_path": "a.jsonl", "line_text": line}
        for n, line in lines.items()
    ]
    return make_input_df(spark, "review_uploads", rows)


def make_upload_line(review_id: int, text: str, split: str = "train", label=1) -> str:
    return json.dumps(
        {"review_id": review_id, "text": text, "split": split, "label": label}
    )


def reference_rejection_reason(line: str) -> str | None:
    try:
        record = json.loads(line, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(record, dict):
        return "malformed"
    review_id = record.get("review_id")
    label = record.get("label")
    checks = {
        "bad_id": type(review_id) is int and -(2**63) <= review_id < 2**63,
        "bad_text": type(record.get("text")) is str,
        "bad_split": record.get("split") in ("train", "test", "unsupervised"),
        "bad_label": type(label) is int and abs(label) <= 1,
    }
    return next((reason for reason, passed in checks.items() if not passed), None)


def test_rejection_reasons_match_strict_json_parser(spark):
    suffixes = (
        "",
        " \r",
        " x",
        ",",
        "]}",
        "}",
        f",{VALID_UPLOAD_LINE}",
        VALID_UPLOAD_LINE,
        "\xa0",
        "//",
    )
    lines = [VALID_UPLOAD_LINE + suffix for suffix in suffixes]
    lines += [
        VALID_UPLOAD_LINE + ', {"line_seal": "1"}]}',
        "\ufeff" + VALID_UPLOAD_LINE,
        f"[{VALID_UPLOAD_LINE}]",
        json.dumps(VALID_UPLOAD_LINE),
    ]
    lines += [
        "",
        " ",
        "{}",
        "[]",
        "null",
        "7",
        '""',
        "true",
        VALID_UPLOAD_LINE.replace('"x"', '"label"'),
    ]
    lines += [
        VALID_UPLOAD_LINE.replace('"x"', name)
        for name in ('"line_seal"', '"corrupt"', '"x": 1, "x"')
    ]
    literals = (
        "071",
        "+1",
        "1.",
        "1.0",
        "1e0",
        "-0",
        "NaN",
        "1e999",
        '"1"',
        "true",
        "[1]",
    )
    literals += (str(2**63 - 1), str(2**63), str(-(2**63)), str(-(2**63) - 1), "9" * 50)
    lines += [
        VALID_UPLOAD_LINE.replace(old, new)
        for old in ("71", "-1", "1.5")
        for new in literals
    ]
    rng = random.Random(5)
    for _ in range(4000):
        offset = rng.randrange(len(VALID_UPLOAD_LINE))
        char = rng.choice([*"{}[]\",:\\'0e.- \tT", ""])
        lines.append(
            VALID_UPLOAD_LINE[:offset]
            + char
            + VALID_UPLOAD_LINE[offset + rng.choice([0, 1, 1, 5]) :]
        )

    parsed_df = parse_uploads(make_uploads(spark, dict(enumerate(lines))))
    for line, reason, text in tuples(parsed_df, "line_text", "reason", "text"):
        assert reason == reference_rejection_reason(line), line
        assert reason or text == json.loads(line)["text"]


def test_parser_handles_very_large_lines_and_rejects_json_injection(spark, tmp_path):
    nested_array = "[" * 1_200 + "]" * 1_200
    duplicate_keys = '{"a": 1, "a": 2}'

    def make_line(review_id: int, text: str = '"7"', extra: str = "0") -> str:
        fields = f'"x": {extra}, "review_id": {review_id}, "text": {text}'
        return f'{{{fields}, "split": "test", "label": 1}}'

    expected_outcomes = {
        make_line(1, text=f'"{"a" * 20_100_000}"'): "loaded",
        make_line(2, extra=nested_array): "loaded",
        make_line(3, text='"{}"', extra="9" * 1_200): "loaded",
        make_line(4, text=r'"x\ud83dy \ud83d\ude00 \\ud83d\ude00"'): "loaded",
        make_line(5, text=duplicate_keys): "bad_text",
        make_line(6, text=nested_array): "bad_text",
        make_line(7, text="9" * 1_200): "bad_text",
        make_line('"8"', extra=nested_array): "bad_id",
        '{}], "items": [' + make_line(9): "malformed",
        '{}], "items": [{}, ' + make_line(10): "malformed",
        make_line(11, extra=nested_array[:-1]): "malformed",
    }
    rows = [
        {"line_id": n, "file_path": "a", "line_text": text, "landed_at": at(days=n)}
        for n, text in enumerate(expected_outcomes)
    ]
    data_dir = write_inputs(tmp_path, review_uploads=rows)
    audit_rows = tuples(upload_audit(spark, data_dir), "first_line_id", "outcome")
    assert audit_rows == list(enumerate(expected_outcomes.values()))
    for query in (review_ingest, stream_review_ingest):
        loaded_df = query(spark, data_dir).selectExpr(
            "review_id", "length(text)", "left(text, 13)"
        )
        assert tuples(loaded_df) == [
            (1, 20_100_000, "a" * 13),
            (2, 1, "7"),
            (3, 2, "{}"),
            (4, 13, "x\ufffdy 😀 \\ud83d\ufffd"),
        ]


def test_load_keeps_latest_valid_line_and_is_idempotent(spark, tmp_path):
    corpus = Corpus(spark, str(tmp_path))
    first_df = make_uploads(
        spark,
        {
            5: make_upload_line(1, "newer"),
            6: make_upload_line(2, "stays"),
            7: make_upload_line(3, "moves"),
        },
    )
    second_df = make_uploads(
        spark,
        {
            1: make_upload_line(1, "older"),
            8: make_upload_line(2, "bad", label=9),
            9: make_upload_line(3, "moved", "test"),
        },
    )
    for batch_df in (first_df, second_df, second_df, first_df):
        corpus.load(batch_df)
    assert tuples(corpus.reviews.read(), "review_id", "split", "text") == [
        (1, "train", "newer"),
        (2, "train", "stays"),
        (3, "test", "moved"),
    ]
    quarantined = tuples(corpus.quarantine.read(), "file_path", "line_id", "reason")
    assert quarantined == [("a.jsonl", 8, "bad_label")]

    train_df = corpus.reviews.read().filter("split = 'train'")
    assert tuples(train_df, "review_id") == [(1,), (2,)]
    assert "PartitionFilters: [isnotnull(split" in get_physical_plan(train_df)


def test_surrogate_keys_are_unique_and_deterministic_with_duplicates(
    spark, awkward_dir
):
    keyed_df = review_ids(spark, awkward_dir)
    columns = ("review_id", "split", "label")
    rows = tuples(keyed_df)
    assert tuples(keyed_df, *columns) == tuples(
        read_input(spark, awkward_dir, "reviews"), *columns
    )
    assert len({row[0] for row in rows}) == len(rows)
    assert rows[0][0] >= 0
    assert tuples(keyed_df.repartition(3)) == rows


def test_imports_corpus_from_label_folders(spark, tmp_path):
    files = {
        "train/pos/0.txt": b"good",
        "train/unsup/0.txt": b"\xff",
        "test/neg/0.txt": b"bad",
    }
    for name, content in (files | {"train/pos/notes.md": b"skipped"}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    reviews_df = read_reviews_from_folders(spark, str(tmp_path))
    assert reviews_df.dtypes == make_input_df(spark, "reviews", []).dtypes
    assert tuples(reviews_df, "split", "text", "label") == [
        ("test", b"bad", 0),
        ("train", b"good", 1),
        ("unsupervised", b"\xff", -1),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_import_round_trips_values_regardless_of_column_order(
    spark, tmp_path, file_format
):
    texts = [
        '"',
        ' a,"b"\\ ',
        "x\r\ny\nz\r",
        "\tÉé😀",
        "#no\0comment",
        "",
        "\\",
        "w" * 10**6,
    ]
    reviews = [
        (n, "train", text, None if n == 3 else n - 2)
        for n, text in enumerate(texts * 2)
    ]
    columns = CorpusColumns("id", "part", "the.body", "polarity")
    (tmp_path / "in").mkdir()
    for file_index, fields in enumerate([[*columns, "other"], [*reversed(columns)]]):
        records = [
            dict(zip(columns, review)) for review in reviews[file_index * 8 :][:8]
        ]
        with open(
            tmp_path / "in" / f"part {file_index}", "w", newline="", encoding="utf-8"
        ) as file:
            if file_format == "json":
                file.writelines(
                    json.dumps({n: r.get(n) for n in fields}) + "\n" for r in records
                )
            else:
                writer = csv.DictWriter(
                    file, fields, lineterminator=("\r\n", "\n")[file_index]
                )
                writer.writeheader()
                writer.writerows(records)
    for _ in range(2):
        corpus_df = import_files(
            spark, f"{tmp_path}/in", file_format, columns, f"{tmp_path}/corpus"
        )
        assert tuples(corpus_df.drop("line_id")) == reviews


def test_import_rejects_missing_columns_and_conflicting_rows(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "review_id,split,text,label\n1,train,a,1\n1,train,b,1\n"
    )
    for columns, expected_error in (
        (CorpusColumns(), KeyViolationError),
        (CorpusColumns("id"), ReelmoodError),
    ):
        with pytest.raises(expected_error):
            import_files(
                spark, f"{tmp_path}/in.csv", "csv", columns, f"{tmp_path}/corpus"
            )


def test_imports_lexicon_from_file(spark, tmp_path):
    path = tmp_path / "lexicon.txt"
    path.write_bytes(
        b'word\tmean\ngood\t1.0\t0.9\n "meh\t-1\r\n\ngood\t+1.9\ngood\tNaN\n'
    )
    valences_df = parse_valences(read_lexicon_lines(spark, str(path)))
    assert tuples(valences_df) == [('"meh', -1.0), ("good", 1.9)]
