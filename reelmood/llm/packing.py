"""Pack documents into training sequences, ordered along a space-filling curve.

Documents are sorted by the Hilbert key of their projected word counts (see ``hilbert``),
concatenated, and split at every multiple of the sequence length. Adjacent documents therefore have
similar vocabulary, and only the final sequence needs padding.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmood.llm.hilbert import MAX_DIMENSIONS, curve_keys
from reelmood.llm.ragged import sizes_to_offsets, concat_ranges
from reelmood.llm.tokens import Encoder
from reelmood.llm.words import CHUNK_BYTES, apply_text_udf, slices_by_size, split_words
from reelmood.operators.ranking import with_running_totals
from reelmood.workspace import materialize

_NUMERIC_COLUMNS = (
    "doc_id",
    "curve_key",
    "doc_tokens",
    "start",
    "length",
    "sequence_id",
    "offset",
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document segment in a sequence.

    A document is encoded as its token ids followed by ``end_id``, and every token belongs to
    exactly one segment. Each row has ``doc_id``, the document's ``curve_key`` and ``doc_tokens``,
    the segment's ``start`` in the document, its ``length``, its ``sequence_id`` and ``offset`` in
    that sequence, and its ``ids`` as little-endian 32-bit integers. ``tokenizer_file`` is only
    needed on the driver.

    Null or empty text is encoded as ``end_id`` alone, and long documents span as many sequences as
    needed. Ties on the curve key are broken by ``doc_id``. Duplicate rows and rows with a null id
    are all packed. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1 or not 1 <= dimensions <= MAX_DIMENSIONS:
        raise ValueError(
            f"sequences need a length, and 1 to {MAX_DIMENSIONS} dimensions"
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    storage_dtype = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
    encoded = materialize(
        _encode(docs, tokenizer_json, end_id, dimensions, storage_dtype), "tokens"
    )

    # Compute the order on a narrow projection, so token ids are shuffled only once, in the join.
    sort_keys = encoded.selectExpr(
        "0 AS curve", "struct(curve_key, doc_id, row) place", "doc_tokens"
    )
    end_offsets = with_running_totals(sort_keys, ["curve"], "place", ["doc_tokens"])
    with_offsets = encoded.join(
        end_offsets.selectExpr("place.row", "doc_tokens_so_far AS end"), "row"
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                batch["doc_tokens"].to_numpy(), CHUNK_BYTES
            ):
                yield _pieces(batch[row_slice], sequence_length, storage_dtype)

    return with_offsets.mapInArrow(
        split_documents,
        ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary",
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its segments' ``doc_ids`` and ``offsets``.

    A sequence is padded to ``sequence_length`` unless ``n_tokens`` is already a power of two.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments, F.sum("length").alias("n_tokens")
    )
    pad_length = f"int(IF(bit_count(n_tokens) = 1, 0, {sequence_length} - n_tokens))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {pad_length}))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"concat(aggregate(pieces.ids, X'', (so_far, ids) -> so_far || ids), {padding}) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _encode(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    dimensions: int,
    storage_dtype: np.dtype,
) -> DataFrame:
    # Python workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    field_names = ["curve_key", "doc_tokens", "ids"]

    def encode_batch(texts: pa.Array) -> pa.Array:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        words = split_words(texts)
        ids = broadcast_state.value["encoder"].encode(texts, words)
        ids_with_eos = np.insert(
            ids.values.astype(storage_dtype), ids.offsets[1:], end_id
        )
        fields = (
            curve_keys(words.hashes, dimensions),
            ids.sizes + 1,
            _to_binary_array(ids_with_eos, ids.sizes + 1),
        )
        return pa.StructArray.from_arrays(fields, field_names)

    fields = apply_text_udf(
        encode_batch, "curve_key bigint, doc_tokens bigint, ids binary"
    )
    encoded = docs.select(F.col("doc_id").cast("bigint"), fields.alias("fields"))
    return encoded.select(
        "doc_id", "fields.*", F.monotonically_increasing_id().alias("row")
    )


def _pieces(
    batch: pa.RecordBatch, sequence_length: int, storage_dtype: np.dtype
) -> pa.RecordBatch:
    doc_ends = batch["end"].to_numpy()
    doc_starts = doc_ends - batch["doc_tokens"].to_numpy()
    segment_counts = (
        (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    )
    doc_idx = np.repeat(np.arange(len(batch)), segment_counts)
    sequence_ids = concat_ranges(doc_starts // sequence_length, segment_counts)
    starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length) - starts
    )
    ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), storage_dtype).astype("<u4")
    columns = [batch[name].take(doc_idx) for name in _NUMERIC_COLUMNS[:3]]
    columns += [
        starts - doc_starts[doc_idx],
        lengths,
        sequence_ids,
        starts % sequence_length,
        _to_binary_array(ids, lengths),
    ]
    return pa.record_batch(columns, [*_NUMERIC_COLUMNS, "ids"])
