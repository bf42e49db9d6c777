"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Exact duplicates collapse to one point. Points are assigned to candidate regions (see
``neighbourhoods``), which are recursively partitioned into Voronoi cells around pivots, with
triangle-inequality windows for points near a boundary (see ``metric_join`` and ``voronoi``). Links
are counted and merged locally.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.llm.components import find_connected_components
from reelmood.llm.frames import (
    ScratchDir,
    is_broadcastable,
    lookup,
    unique_column_name,
    text_digest,
)
from reelmood.llm.metric_join import BLOCK_LOAD, join_regions
from reelmood.llm.neighbourhoods import find_candidate_regions
from reelmood.llm.skew import get_hot_key_salts, salted_join
from reelmood.llm.words import WORD_PATTERN, apply_text_udf, shingle_sets


class _Groups(NamedTuple):
    """Lookup table of ``root`` and ``n_links`` by digest for linked texts, plus hot key salts."""

    table: DataFrame
    hot: dict[int, int]

    def attach(self, df: DataFrame, digest: Column, name: str) -> DataFrame:
        """Add ``root`` and ``n_links`` as struct column ``name``, null for rows without links."""
        if is_broadcastable(self.table, 2 * F.octet_length("key")):
            return lookup(df, digest, F.broadcast(self.table), name)
        join_key = unique_column_name(df, f"{name}_key")
        keyed_df = df.withColumn(join_key, digest)
        lookup_df = self.table.toDF(join_key, name)
        return salted_join(
            keyed_df, lookup_df, [join_key], self.hot, ["doc_id"], "left"
        ).drop(join_key)


def find_similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ASCII letters are lowercased, and a text shorter than a shingle counts as one shingle.
    ``component_id`` is the smallest id in the row's connected component, including its own.

    Null or wordless texts have no shingles or links. Texts are compared in full, at any length.
    Links depend only on the text, so duplicate rows link to each other and are all returned.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    groups = _build_groups(docs, shingle_words, threshold, block_load, count_links=True)
    n_shingles = apply_text_udf(
        lambda texts: pa.array(shingle_sets(texts, shingle_words).sizes), "bigint"
    )
    hashed_df = docs.select(
        "doc_id", text_digest().alias("digest"), n_shingles.alias("n_shingles")
    )
    return groups.attach(
        hashed_df, F.expr("IF(n_shingles > 0, digest, NULL)"), "found"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(found.root.doc_id, doc_id) AS component_id",
        "coalesce(found.n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Keep one row per component of :func:`find_similarity_components`, with all its columns.

    The row with the smallest id is kept; if several share that id, exactly one is kept. Rows
    without words have no links, so they are all kept.
    """
    groups = _build_groups(
        docs, shingle_words, threshold, block_load, count_links=False
    )
    group_col = unique_column_name(docs, "found")
    digest = F.when(F.col("text").rlike(WORD_PATTERN), text_digest())
    joined_df = groups.attach(docs, digest, group_col)
    root = F.col(group_col)["root"]
    is_canonical = F.col("doc_id").eqNullSafe(root["doc_id"]) & (
        text_digest() == root["digest"]
    )
    canonical_df = joined_df.filter(is_canonical).dropDuplicates([group_col])
    return (
        joined_df.filter(F.col(group_col).isNull()).union(canonical_df).drop(group_col)
    )


def _build_groups(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    block_load: int,
    count_links: bool,
) -> _Groups:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts_df = docs.select("doc_id", "text").filter(F.col("text").rlike(WORD_PATTERN))
    hashed_df = texts_df.withColumn("holder", F.xxhash64("text"))

    with ScratchDir(docs.sparkSession, "jaccard") as scratch:
        utf8_df = hashed_df.select("holder", F.make_valid_utf8("text").alias("text"))
        regions_df = find_candidate_regions(
            utf8_df, shingle_words, exact_threshold, scratch
        )
        node_expr = "struct(min(doc_id) IS NULL AS unnamed, min(doc_id) AS doc_id, digest) AS node"
        docs_by_digest = hashed_df.withColumn("digest", text_digest()).groupBy(
            "digest", "holder"
        )
        nodes_df = scratch.store(
            docs_by_digest.agg(F.expr(node_expr), F.count("*").alias("copies"))
        )

        if is_broadcastable(regions_df, 8 * F.size("regions")):
            candidates_df = hashed_df.join(F.broadcast(regions_df), "holder")
        else:
            hot_key_salts = get_hot_key_salts(nodes_df, ["holder"], "copies")
            candidates_df = salted_join(
                hashed_df, regions_df, ["holder"], hot_key_salts, ["doc_id"]
            )
        candidates_df = candidates_df.select(
            "text", "regions", text_digest().alias("digest")
        )
        candidates_df = candidates_df.dropDuplicates(["digest"])
        shingles = apply_text_udf(
            lambda chunk: shingle_sets(chunk, shingle_words).to_arrow(np.int64),
            "array<bigint>",
        )
        points_df = candidates_df.join(nodes_df.drop("holder"), "digest").withColumn(
            "shingles", shingles
        )
        points_df = points_df.selectExpr(
            "*", "posexplode(regions) AS (earlier, region)"
        )
        points_df = points_df.withColumn("met_in", F.expr("slice(regions, 1, earlier)"))
        links_df = scratch.store(
            join_regions(points_df, exact_threshold, scratch, block_load, count_links)
        )

        extra_link_dfs = [
            nodes_df.filter("copies > 1").selectExpr(
                "node", "node AS root", "copies - 1 AS linked"
            ),
            find_connected_components(
                links_df.select("node", "root"), scratch
            ).selectExpr("*", "0 linked"),
        ]
        links_by_digest = (
            links_df.union(extra_link_dfs[0])
            .union(extra_link_dfs[1])
            .groupBy(F.col("node.digest").alias("key"))
        )
        value = F.struct(F.min("root").alias("root"), F.sum("linked").alias("n_links"))
        lookup_df = scratch.result(links_by_digest.agg(value.alias("value")))
        return _Groups(lookup_df, get_hot_key_salts(nodes_df, ["digest"], "copies"))
