"""Test block classifier training on held-out synthetic pages."""

from pyspark.sql import functions as F

from reelmood.llm.block_training import train_block_weights
from reelmood.llm.extraction import BLOCK_WEIGHTS, label
from reelmood.llm.page_blocks import Page
from reelmood.workspace import create_small_df
from tests.llm.support import LONG_TEXT, corpus, make_edge_case_documents, random_text
from tests.llm.test_extraction import ARTICLE, LAYOUTS, LINKS

ZERO_WEIGHTS = dict.fromkeys(BLOCK_WEIGHTS, 0.0)


def extract_main_text(html: str, weights: dict[str, float]) -> str:
    page = Page(html)
    return " ".join(
        block.text
        for block, is_content in zip(page.blocks, label(page, weights))
        if is_content
    )


def make_synthetic_page(seed: int, tag: str) -> tuple[str, str]:
    paragraphs = [f"{random_text(10 + 7 * n, 10 * seed + n)}." for n in range(5)]
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<div>{LINKS}</div><{tag}>{body}</{tag}><div>© {seed}</div>", " ".join(
        paragraphs
    )


def test_training_on_article_tags_generalises_to_untagged_pages(spark):
    pages = corpus(
        spark, [make_synthetic_page(seed, "article")[0] for seed in range(1, 9)]
    )
    weights = train_block_weights(pages.toDF("page_id", "html"), prior=ZERO_WEIGHTS)
    html, expected = make_synthetic_page(99, "div")
    assert extract_main_text(html, ZERO_WEIGHTS) == ""
    assert extract_main_text(html, weights) == expected


def test_trains_on_ground_truth_text_without_semantic_markup(spark):
    rows = [make_synthetic_page(seed, "div") for seed in range(1, 9)]
    pages = create_small_df(spark, rows, "html string, text string")
    weights = train_block_weights(pages, F.col("text"), max_pages=5, prior=ZERO_WEIGHTS)
    html, expected = make_synthetic_page(99, "section")
    assert extract_main_text(html, weights) == expected


def test_training_on_one_layout_does_not_regress_other_layouts(spark, sample_dir):
    weights = train_block_weights(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    assert weights != BLOCK_WEIGHTS
    actual = {name: extract_main_text(html, weights) for name, html in LAYOUTS.items()}
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE)


def test_training_ignores_unusable_and_duplicate_pages(spark):
    def train_on_pages(html_pages: list[str | None]) -> dict[str, float]:
        docs = make_edge_case_documents(
            spark, [(None, html, None, None, None) for html in html_pages]
        )
        return train_block_weights(docs.withColumn("html", docs["text"]))

    unusable = [None, "", "<article>", "<!-- <article> -->x", LAYOUTS["bare"]]
    usable = [LAYOUTS["semantic"], f"<article>{LONG_TEXT}"]
    assert train_on_pages([]) == train_on_pages(unusable) == BLOCK_WEIGHTS
    assert train_on_pages(usable) == train_on_pages([*unusable, *usable, usable[0]])
