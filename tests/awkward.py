"""Small synthetic input tables full of edge cases and deliberately corrupted records.

Words and values are sampled from small pools, so that ties, duplicates, boundary values and every
combination of the scoring rules occur often.
"""

import json
import math
import random

from reelmood.operators.network import Network
from tests.support import at

VALENCES = {
    "good": "1.9",
    "bad": "-1.9",
    "fine": "+0.8",
    "mad": "-2.25",
    "kind": "2.4",
    "flat": "0",
    "never": "-0.4",
    "awfully": "-2",
    "can't": "-0.3",
    "edge": "0.293",
    ":)": "2.0",
    "été": "1.1",
    "but": "0.1",
}
BOOSTERS = {
    "very": 0.293,
    "so": 0.293,
    "awfully": 0.293,
    "barely": -0.293,
    "kind of": -0.293,
}
NEGATORS = ["not", "never", "hardly"]
IDIOMS = {"mad fine": 3.0, "fine plot": -3.0, "mad fine plot": -2.5, "of the plot": 1.5}

WORDS = [
    *VALENCES,
    *BOOSTERS,
    *NEGATORS,
    *IDIOMS,
    "the",
    "plot",
    "of",
    "this",
    "never so",
    "never this",
    "least",
    "at least",
    "very least",
    "isn't",
    "a",
    "I",
    "42",
    "<br />",
    "映画",
    "🙂",
    "🙂🙂",
    "cafe\u0301",
]
PUNCTUATION = [""] * 25 + [
    ".",
    ",",
    "!",
    "?",
    "!!",
    "???",
    "?!",
    "?!?!",
    "...",
    '"',
    "'",
    "-",
    ")",
]
SEPARATORS = [" "] * 20 + ["  ", "\t", "\r\n", "\u00a0", "\u2009", "\u0085"]
INVALID_UTF8 = [
    b"\xff good",
    b"good \xc3",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
    b"\xf4\x90\x80\x80",
]
MODEL_NAMES = ["review_polarity"] * 4 + ["Review_Polarity", "lite"]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    review_ids = [-(2**63), -7, 0, 2**63 - 1, *rng.sample(range(1, 2**40), 500)]
    tables = {
        "reviews": _add_duplicates(
            rng, [_random_review(rng, review_id) for review_id in review_ids]
        ),
        "review_edits": _add_duplicates(
            rng, [_random_edit(rng, n, review_ids[:40]) for n in range(150)]
        ),
        "review_uploads": [_random_upload(rng, line_id) for line_id in range(300)],
        "lexicon_lines": _make_lexicon_lines(),
        "rule_terms": _make_rule_terms(),
        "score_requests": _add_duplicates(
            rng, [_random_request(rng, n) for n in range(600)]
        ),
        "prediction_log": _add_duplicates(
            rng, [_random_call(rng, n, review_ids[:60]) for n in range(1500)]
        ),
        "label_feedback": _add_duplicates(
            rng, [_random_feedback(rng, n) for n in range(4000)]
        ),
        "documents": [
            {"doc_id": n, "text": rng.choice([_random_text(rng), None])}
            for n in range(60)
        ],
        "labels": [
            {"doc_id": n, "toxic": rng.choice([0, 1, None])} for n in range(20, 80)
        ],
        **_random_registry(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    served_features = [
        {"prediction_id": n} | _random_request(rng, n) for n in range(70, 1600)
    ]
    return tables | {"served_features": _add_duplicates(rng, served_features)}


def _add_duplicates(rng, rows):
    """Add random duplicates, plus one hot row repeated to fill about a third of the table."""
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[9]] * (len(rows) // 2)


def _random_timestamp(rng):
    day = rng.choice([*range(30), *range(45, 60)])
    return at(
        days=day,
        minutes=rng.choice([0, 0, 15, 700]),
        microseconds=rng.choice([0, 0, -1]),
    )


def _random_text(rng):
    def random_token():
        word = rng.choice([str] * 6 + [str.upper, str.capitalize])(rng.choice(WORDS))
        return (
            rng.choice(PUNCTUATION + [""] * 60)
            + word
            + rng.choice(PUNCTUATION)
            + rng.choice(SEPARATORS)
        )

    text = "".join(
        random_token() for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 13, 21, 110]))
    )
    return rng.choice([str] * 5 + [str.strip, str.upper])(text)


def _random_content(rng):
    text = rng.choice(
        [_random_text(rng).encode()] * 12 + [None, rng.choice(INVALID_UTF8)]
    )
    split = rng.choice(["train"] * 5 + ["test", "test", "unsupervised", "Train", "all"])
    return {
        "split": split,
        "text": text,
        "label": rng.choice([0, 1, 0, 1, -1, 7, None]),
    }


def _random_review(rng, review_id):
    return _random_content(rng) | {
        "review_id": review_id,
        "film_id": rng.choice([1, 1, 2, 3, rng.randrange(2**40), None]),
        "posted_at": rng.choice([_random_timestamp(rng)] * 9 + [None]),
        "received_at": _random_timestamp(rng),
    }


def _random_edit(rng, edit_id, review_ids):
    is_deleted = rng.random() < 0.2
    content = (
        {}
        if is_deleted
        else _random_content(rng) | rng.choice([{}] * 9 + [{"split": None}])
    )
    return content | {
        "edit_id": edit_id,
        "review_id": rng.choice([*review_ids, *range(-30, -10)]),
        "is_deleted": is_deleted,
        "edited_at": at(days=rng.randrange(3)),
        "received_at": _random_timestamp(rng),
    }


def _random_upload(rng, line_id):
    fields = {
        "review_id": rng.choice(
            [rng.randrange(40)] * 20 + [-(2**63), 2**63, "7", 7.0, None]
        ),
        "text": rng.choice([_random_text(rng)] * 20 + ["", 5, None, ["good"]]),
        "split": rng.choice(["train", "test", "unsupervised"] * 7 + ["Train", 1, None]),
        "label": rng.choice([-1, 0, 1] * 7 + [2, 1.0, True, "1", None]),
        "Label": {"review_id": rng.choice([1, "x"])},
    }
    selected_fields = rng.sample(sorted(fields), rng.choice([5] * 9 + [4]))
    line = json.dumps(
        {name: fields[name] for name in selected_fields},
        ensure_ascii=rng.random() < 0.5,
    )
    malformed_lines = [
        line[:-1],
        line + " x",
        line * 2,
        f"[{line}]",
        line.replace('"', "'"),
        "",
        "null",
    ]
    return {
        "line_id": line_id,
        "file_path": f"landing/{rng.choice('aAbc')}.jsonl",
        "line_text": rng.choice([line] * 30 + [f" {line}\r"] + malformed_lines),
        "landed_at": at(days=rng.randrange(4), microseconds=rng.choice([0, -1])),
    }


def _make_lexicon_lines():
    lines = [
        "word\tmean",
        "good\t-3.0\t0.5",
        *(f"{w}\t{v}\t0.5\t[1]" for w, v in VALENCES.items()),
    ]
    lines += ["", "good\tNaN", "plot\t1,5", "\t2.0", "so\t.5"]
    lines += [" bad\t-1.9\r", "FINE\t-4", "of the\t1"]
    return [
        {"line_no": line_no, "line_text": line} for line_no, line in enumerate(lines)
    ]


def _make_rule_terms():
    terms_by_kind = {
        "booster": BOOSTERS,
        "negator": dict.fromkeys(NEGATORS, -0.74),
        "idiom": IDIOMS,
    }
    return [
        {"term": term, "term_kind": kind, "weight": weight}
        for kind, terms in terms_by_kind.items()
        for term, weight in terms.items()
    ]


def _random_request(rng, request_id):
    vector = [rng.choice([0.0, 1.0, round(rng.uniform(-1, 1), 2)]) for _ in range(4)]
    invalid_vectors = [None, [], vector[:3], [*vector, 0.0]]
    invalid_vectors += [[*vector[:3], value] for value in (None, math.nan, -math.inf)]
    return {
        "request_id": request_id,
        "model_name": rng.choice([*MODEL_NAMES, "unknown", None]),
        "stage": rng.choice(
            ["Production", "Production", "Staging", "production", None]
        ),
        "model_version": rng.choice([None, None, rng.randrange(12)]),
        "features": rng.choice([vector] * 30 + invalid_vectors),
        "label": rng.choice([0, 1, 0, 1, 5, None]),
        "requested_at": rng.choice([_random_timestamp(rng), at(days=59)]),
        "received_at": _random_timestamp(rng),
    }


def _random_call(rng, prediction_id, review_ids):
    edge_cases = [
        None,
        math.nan,
        -1.0,
        1.5,
        0.0,
        0.3,
        0.5,
        0.57,
        0.07,
        math.nextafter(0.57, 1),
        1.0,
    ]
    return {
        "prediction_id": prediction_id,
        "review_id": rng.choice(
            [rng.choice(review_ids)] * 4 + [review_ids[5]] * 3 + [None, -99]
        ),
        "model_name": rng.choice(MODEL_NAMES),
        "model_version": rng.choice([1, 2, 3] * 30 + [prediction_id]),
        "probability": rng.choice([rng.random()] * 10 + edge_cases),
        "latency_ms": rng.choice([rng.randrange(50)] * 5 + [None, None, -3, 2**31 - 1]),
        "predicted_at": _random_timestamp(rng),
        "received_at": _random_timestamp(rng),
    }


def _random_feedback(rng, feedback_id):
    return {
        "feedback_id": feedback_id,
        "prediction_id": rng.choice([rng.randrange(1600)] * 8 + [3, None]),
        "label": rng.choice([0, 1, 0, 1, 0, 1, 2, None]),
        "labelled_at": _random_timestamp(rng),
        "received_at": _random_timestamp(rng),
    }


def _random_registry(rng):
    def make_layers(run_no):
        valid = Network.initial(run_no).to_layers()
        truncated = valid[0] | {"weights": valid[0]["weights"][:3]}
        ragged = valid[1] | {
            "weights": [[0.0] * 15, [0.0] * 17, *valid[1]["weights"][2:]]
        }
        invalid = [[], valid[:2], valid + valid[2:]]
        invalid += [[truncated, *valid[1:]], [valid[0], ragged, valid[2]]]
        invalid += [
            [*valid[:2], valid[2] | {"bias": bias}]
            for bias in ([math.nan], [None], None)
        ]
        invalid += [[*valid[:2], None]]
        return invalid[run_no // 4 % len(invalid)] if run_no % 4 == 0 else valid

    runs = [
        {
            "run_id": f"{'rR'[run_no % 2]}{run_no}",
            "model_name": rng.choice([*MODEL_NAMES, "brand_new"]),
            "run_status": rng.choice(["FINISHED"] * 6 + ["finished", "KILLED"]),
            "started_at": at(days=rng.randrange(3)),
            "layers": make_layers(run_no),
        }
        for run_no in range(60)
    ]
    versions = [
        {
            "model_name": name,
            "model_version": n,
            "run_id": run_id,
            "registered_at": at(),
        }
        for name in sorted(set(MODEL_NAMES))
        for n, run_id in {
            1: "R1",
            2: "r2",
            3: "R3",
            4: "r4",
            6: "R1",
            8: "deleted",
        }.items()
    ]
    transitions = [
        (
            rng.choice(MODEL_NAMES),
            rng.choice(["Staging", "Production"]),
            rng.randrange(1, 9),
        )
        for _ in range(40)
    ]
    transitions += [
        ("review_polarity", "Production", 2),
        ("unregistered", "Staging", 1),
    ]
    changes = [
        {
            "change_id": change_id,
            "model_name": name,
            "stage": stage,
            "model_version": version,
            "changed_at": at(days=3 + change_id + rng.randrange(8)),
        }
        for change_id, (name, stage, version) in enumerate(transitions)
    ]
    return {"model_runs": runs, "model_versions": versions, "stage_changes": changes}
