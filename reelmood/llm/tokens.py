"""Tokenization with a ``tokenizers`` vocabulary file, caching the token ids of each distinct word."""

import json
import re
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from reelmood.llm.ragged import RaggedArray, sizes_to_offsets
from reelmood.llm.words import Words

# The word cache is cleared once it exceeds this many token ids.
MAX_REMEMBERED_IDS = 1 << 23

# Pipeline steps of word-level BPE tokenizers. The split never emits a piece containing whitespace.
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_PRE_TOKENIZER = {
    "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Those steps split a matching word into letters and punctuation, and map each character on its own.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?]*)")


def encodes_word_by_word(definition: dict) -> bool:
    """Return whether the definition guarantees that per-word and full-text encoding are equal."""

    def get_steps(stage_key: str, steps_key: str) -> list[dict]:
        stage = definition.get(stage_key) or {}
        return stage.get(steps_key) or [stage]

    split_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers")
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    safe_normalizers = ({"type": "NFC"}, {"type": "Lowercase"}, _WHITESPACE_NORMALIZER)
    return (
        _SPLIT_PRE_TOKENIZER.items() <= split_step.items()
        and all(
            _BYTE_LEVEL_PRE_TOKENIZER.items() <= step.items()
            for step in remaining_steps
        )
        and all(
            step in safe_normalizers for step in get_steps("normalizer", "normalizers")
        )
        and not any(
            re.search(r"\s", token) or _PLAIN_WORD_PATTERN.fullmatch(token)
            for token in added_tokens
        )
    )


class Encoder:
    """Batch encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = encodes_word_by_word(json.loads(definition))
        plain_chars = (
            filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
            if self._by_word
            else ()
        )
        self._spelling = {ord(char): self._respelt(char) for char in plain_chars}
        self._model = self._tokenizer.model
        self._forget()

    def encode(self, texts: pa.Array, words: Words) -> RaggedArray:
        """Return token ids per text, given its unnormalized words. Null texts yield empty rows."""
        if not self._by_word:
            return _as_ragged(
                [self._text_ids(text or "") for text in texts.to_pylist()]
            )
        if len(self._ids.values) > MAX_REMEMBERED_IDS:
            self._forget()
        codes, unique_hashes = pd.factorize(words.hashes.values, sort=True)
        positions = np.searchsorted(self._hashes, unique_hashes)
        is_new = positions == np.searchsorted(self._hashes, unique_hashes, "right")
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        spans = zip(
            words.starts[word_indices[is_new]].tolist(),
            words.ends[word_indices[is_new]].tolist(),
        )
        encoded = _as_ragged(
            [self._word_ids(words.data[start:end].decode()) for start, end in spans]
        )
        self._remember(positions[is_new], unique_hashes[is_new], encoded)

        ids_per_word = self._ids.take(
            self._rows[np.searchsorted(self._hashes, unique_hashes)][codes]
        )
        return RaggedArray(
            ids_per_word.values, ids_per_word.offsets[words.hashes.offsets]
        )

    def _text_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word: str) -> list[int]:
        """Encode one word. Plain words bypass the preprocessing steps, which dominate runtime."""
        if not (plain_match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self._text_ids(word)
        pieces = [
            piece.translate(self._spelling) for piece in plain_match.groups() if piece
        ]
        return [token.id for piece in pieces for token in self._model.tokenize(piece)]

    def _respelt(self, char: str) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(char)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    def _remember(
        self, positions: np.ndarray, hashes: np.ndarray, ids: RaggedArray
    ) -> None:
        self._hashes = np.insert(self._hashes, positions, hashes)
        self._rows = np.insert(
            self._rows, positions, len(self._ids) + np.arange(len(ids))
        )
        offsets = np.concatenate(
            [self._ids.offsets, self._ids.offsets[-1] + ids.offsets[1:]]
        )
        self._ids = RaggedArray(np.concatenate([self._ids.values, ids.values]), offsets)

    def _forget(self) -> None:
        self._hashes, self._rows = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._ids = _as_ragged([])


def _as_ragged(rows: list[list[int]]) -> RaggedArray:
    sizes = np.fromiter(map(len, rows), np.int64)
    return RaggedArray(
        np.fromiter(chain.from_iterable(rows), np.uint32), sizes_to_offsets(sizes)
    )
