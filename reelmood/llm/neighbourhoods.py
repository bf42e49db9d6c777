"""Exact candidate generation for a Jaccard metric-space join, using prefix filtering.

Unrelated texts are at a distance of almost 1 from each other and from every pivot. They lie on
every Voronoi boundary, so pivot partitioning alone would replicate them to every region. The join
therefore starts from candidate regions of related texts, within which distances do vary.

Each set's shingles are hashed into buckets, and each bucket's contents form a signature. Two sets
that meet the threshold differ in at most h shingles, and hence in at most h buckets. With
signatures sorted by ascending frequency, their prefixes of length h + 1 must overlap. Every similar
pair therefore shares a region, while boilerplate sorts last and generates no candidates.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.frames import ScratchDir
from reelmood.llm.ragged import RaggedArray, concat_ranges, find_run_starts
from reelmood.llm.shared_keys import KEY_COLUMNS, build_key_batch, filter_shared_keys
from reelmood.llm.skew import get_hot_key_salts, salted_join
from reelmood.llm.words import chunk_batches, mix64, shingle_sets

# Inclusive upper bound of each size class. A pair is bucketed by the class of its smaller set.
_SIZE_CLASS_LIMITS = (256 * 1.6 ** np.arange(40)).astype(np.int64)

# Use more buckets than can differ, so that a text can skip its most frequent signatures.
_BUCKETS_PER_DIFFERENCE = 1.4


def find_candidate_regions(
    texts: DataFrame, shingle_size: int, threshold: Fraction, scratch: ScratchDir
) -> DataFrame:
    """Return ``holder`` and its sorted ``regions`` for every text that could have a match.

    ``texts`` has ``text`` and its hash, ``holder``. Any two texts whose similarity meets the
    threshold share at least one region.
    """

    def emit_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            text_hashes, first_idx = np.unique(
                chunk["holder"].to_numpy(), return_index=True
            )
            sets = shingle_sets(chunk["text"].take(first_idx), shingle_size)
            keys, row_idx, size_class, num_skippable = compute_signatures(
                sets, threshold
            )
            yield build_key_batch(
                keys, text_hashes[row_idx], size_class=size_class, spare=num_skippable
            )

    signatures = texts.mapInArrow(
        emit_signatures, f"{KEY_COLUMNS}, size_class int, spare int"
    )
    shared = scratch.store(filter_shared_keys(signatures))
    counts = scratch.store(shared.groupBy("key").agg(F.count("*").alias("holders")))

    # Unique signatures sort first and cannot match, so dropping the most frequent ones is enough.
    keys_by_frequency = F.sort_array(F.collect_set(F.struct("holders", "key")))["key"]
    with_counts = salted_join(
        shared,
        counts,
        ["key"],
        get_hot_key_salts(counts, ["key"], "holders"),
        ["holder"],
    )
    grouped = with_counts.groupBy("holder", "size_class", "spare")
    candidates = grouped.agg(keys_by_frequency.alias("keys")).filter(
        "size(keys) > spare"
    )
    members = candidates.selectExpr(
        "holder", "explode(slice(keys, 1, size(keys) - spare)) AS region"
    )
    members = _merge_regions(members.withColumn("leader", F.col("holder")), scratch)
    members = _merge_regions(
        members.selectExpr("holder", "explode(regions) region", "leader"), scratch
    )
    return scratch.store(members.select("holder", "regions"))


def _merge_regions(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Merge regions with the same minimum ``leader`` and drop singleton regions.

    Merging loses no pairs and avoids comparing near-duplicates once per signature.
    """
    members = scratch.store(members)
    labels = members.groupBy("region").agg(
        F.min("leader").alias("name"),
        F.count("*").alias("count"),
        (F.min("holder") != F.max("holder")).alias("has_pair"),
    )
    labels = scratch.store(labels.filter("has_pair"))
    labelled = salted_join(
        members, labels, ["region"], get_hot_key_salts(labels, ["region"]), ["holder"]
    )
    return labelled.groupBy("holder").agg(
        F.sort_array(F.collect_set("name")).alias("regions"),
        F.min("name").alias("leader"),
    )


def compute_signatures(
    sets: RaggedArray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return each signature with its row, size class, and how many signatures that row may skip.

    Each set must be sorted. It gets signatures for every size class a smaller match could be in.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sizes = sets.sizes
    min_class = np.searchsorted(
        _SIZE_CLASS_LIMITS, -(-sizes * numerator // denominator)
    )
    num_classes = np.where(
        sizes > 0, np.searchsorted(_SIZE_CLASS_LIMITS, sizes) - min_class + 1, 0
    )
    row_idx = np.repeat(np.arange(len(sets)), num_classes)
    size_class = concat_ranges(min_class, num_classes)
    limit = _SIZE_CLASS_LIMITS[size_class]
    max_differences = (
        np.minimum(sizes[row_idx], limit) * (denominator - numerator) // numerator
    )
    num_buckets = (
        _BUCKETS_PER_DIFFERENCE * limit * (denominator - numerator) / numerator + 1
    ).astype(np.uint64)

    replicas = sets.take(row_idx)
    replica_idx = replicas.rows
    bucket_starts = find_run_starts(
        replica_idx, (replicas.values >> 32) * num_buckets[replica_idx] >> 32
    )
    bucket_hashes = np.add.reduceat(replicas.values, bucket_starts)
    replica_idx = replica_idx[bucket_starts]
    num_skippable = (
        np.bincount(replica_idx, minlength=len(row_idx)) - max_differences - 1
    )

    # Sets that fill so few buckets that all could differ match on an empty-bucket signature.
    sparse_idx = np.flatnonzero(num_skippable < 0)
    bucket_hashes = np.concatenate(
        [bucket_hashes, np.zeros(len(sparse_idx), np.uint64)]
    )
    replica_idx = np.concatenate([replica_idx, sparse_idx])
    keys = bucket_hashes ^ mix64(size_class)[replica_idx]
    return (
        keys,
        row_idx[replica_idx],
        size_class[replica_idx],
        np.maximum(num_skippable, 0)[replica_idx],
    )
