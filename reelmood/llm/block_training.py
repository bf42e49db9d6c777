"""Train the ``extraction`` block classifier on a crawl using logistic regression.

Ground-truth main text gives the best labels but is rarely available. Many more pages have an
``<article>`` element, which provides weak labels for their blocks. Each page is used twice, with
and without its semantic markup, so the classifier also learns to separate content from boilerplate
on pages that have none.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.extraction import BLOCK_WEIGHTS, extract_block_features
from reelmood.llm.frames import ScratchDir
from reelmood.llm.page_blocks import Page
from reelmood.llm.words import chunk_batches
from reelmood.operators.joins import broadcast_if_small

# Total sample weight per page. Integer weights keep sums independent of aggregation order.
_PAGE_WEIGHT = 1 << 24

_NEWTON_STEPS = 400


def train_block_weights(
    pages: DataFrame,
    main_text: Column | None = None,
    max_pages: int = 2_000,
    prior: Mapping[str, float] = BLOCK_WEIGHTS,
    reg_param: float = 0.02,
) -> dict[str, float]:
    """Train weights for ``extract_main_text`` on the ``html`` of at most ``max_pages`` pages.

    Labels come from ``main_text`` where available, and otherwise from the page's ``<article>``.
    The objective is the mean loss per page plus an L2 penalty: ``reg_param`` (the stiffness) times
    half the squared distance from ``prior``. Features absent from the sample therefore keep their
    prior weights.

    The labelled pages with the smallest hashes are sampled and parsed in full. Pages are
    deduplicated, resolving conflicting main texts with ``max``. Null, empty and unlabelled pages
    yield no examples; if there are no examples, the prior is returned. Other columns are ignored.
    """
    if max_pages < 1 or reg_param <= 0:
        raise ValueError("the sample size and the stiffness must be positive")
    ground_truth = F.lit(None) if main_text is None else main_text
    labelled = pages.select(
        F.xxhash64("html").alias("key"),
        F.make_valid_utf8("html").alias("text"),
        F.make_valid_utf8(ground_truth.cast("string")).alias("known"),
    ).filter("known IS NOT NULL OR text RLIKE '(?i)<article'")
    feature_names = list(prior)

    def aggregate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample_weights = Counter()
        for chunk in chunk_batches(batches):
            for html, text in zip(
                chunk["text"].to_pylist(), chunk["known"].to_pylist()
            ):
                examples = list(label_blocks(html or "", text))
                for features, is_content in examples:
                    rounded = tuple(
                        round(float(features[name]), 1) for name in feature_names
                    )
                    sample_weights[rounded, is_content] += -(
                        -_PAGE_WEIGHT // len(examples)
                    )
        if sample_weights:
            columns = *zip(*sample_weights), list(sample_weights.values())
            yield pa.record_batch(
                dict(zip(("features", "is_content", "weight"), columns))
            )

    with ScratchDir(pages.sparkSession, "blocks") as scratch:
        sample_keys = scratch.store(
            labelled.select("key").distinct().orderBy("key").limit(max_pages)
        )
        sample = labelled.join(broadcast_if_small(sample_keys), "key").groupBy("text")
        sample = sample.agg(F.max("known").alias("known"))
        blocks = sample.mapInArrow(
            aggregate_examples,
            "features array<double>, is_content boolean, weight long",
        )
        # Safe to collect: rounded features have under 30,000 combinations at any input size.
        training_rows = sorted(
            blocks.groupBy("features", "is_content").sum("weight").collect()
        )
    if not training_rows:
        return dict(prior)
    prior_weights = np.array([prior[name] for name in feature_names], float)
    return dict(
        zip(
            feature_names,
            _fit_logistic_regression(
                *map(np.array, zip(*training_rows)), prior_weights, reg_param
            ).tolist(),
        )
    )


def label_blocks(
    html: str, main_text: str | None
) -> Iterator[tuple[dict[str, float], bool]]:
    """Yield (features, is_content) for a page's blocks, with and without semantic markup."""
    page = Page(html)
    markup_features = list(extract_block_features(page))
    if main_text is not None:
        padded_text = f" {' '.join(main_text.split())} "
        labels = [f" {block.text} " in padded_text for block in page.blocks]
    elif any(element.role == "article" for element in page.elements):
        labels = list(map(_label_from_markup, markup_features))
    else:
        return
    for element in page.elements:
        element.role = ""
    for variant in (markup_features, extract_block_features(page)):
        yield from (
            example for example in zip(variant, labels) if example[1] is not None
        )


def _label_from_markup(features: Mapping[str, float]) -> bool | None:
    """Infer a weak label, or None for link-heavy article blocks and headlines outside articles."""
    if features["in_furniture"]:
        return False
    if features["in_main_region"]:
        return True if features["link_share"] < 0.5 else None
    return None if features["is_headline"] else False


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    reg_param: float,
) -> np.ndarray:
    """Fit weights by Newton's method, using a fixed Hessian bound so every step lowers the loss."""
    sample_weights = counts / counts.sum()
    hessian_bound = (features.T * sample_weights) @ features / 4 + reg_param * np.eye(
        len(prior)
    )
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        gradient = features.T @ (sample_weights * errors) + reg_param * (
            weights - prior
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return weights
