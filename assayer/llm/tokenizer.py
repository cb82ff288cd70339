"""Tokenizers that separate pre-tokenization from the expensive subword encoding, which is cached.

A tokenizer splits a text into pre-tokens (words, numbers, punctuation, whitespace) and never merges
across their boundaries. A text's token ids are therefore the concatenated ids of its pre-tokens.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from assayer.llm.batches import (
    SMALL_SLICE_BYTES,
    Tokens,
    from_binary,
    lengths_to_offsets,
    slice_batches,
    to_binary,
)

DEFAULT_FILE = "byte_bpe_50k.json"

_UNSEEN, _LETTER, _NUMBER, _OTHER, _BLANK = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
# English contraction suffixes, which byte-level pre-tokenizers keep with their apostrophe.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_MAX_CACHE_ENTRIES = 500_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# SentencePiece replaces spaces with U+2581, which marks the start of a word.
_METASPACE = "▁"
_METASPACE_WORD_PATTERN = re.compile(f"{_METASPACE}+[^{_METASPACE}]*|[^{_METASPACE}]+")
# Pre-token prefixes that distinguish an added token from a word with the same spelling.
_ADDED, _WORD = "+", " "

# Byte-level vocabularies map visible bytes to Latin-1 and the rest to code points from U+0100 up.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_ALPHABET = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


def broadcast_tokenizer(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TwoStepTokenizer]:
    """Broadcast a tokenizer definition and return a factory that tasks call to instantiate it.

    Accepts a SentencePiece ``.model`` or a ``tokenizers`` JSON file, and defaults to
    ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``. Raises ``ValueError`` if the tokenizer cannot encode
    each pre-token independently.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    definition = file.read_bytes()
    tokenizer_cls = (
        _detect_model_tokenizer_class(definition)
        if file.suffix == ".model"
        else _detect_json_tokenizer_class(definition)
    )
    if tokenizer_cls is None:
        raise ValueError(f"{file.name} does not cut texts into independent pre-tokens")
    return partial(tokenizer_cls, spark.sparkContext.broadcast(definition))


def _detect_model_tokenizer_class(definition: bytes) -> type[TwoStepTokenizer] | None:
    processor = SentencePieceProcessor(model_proto=definition)
    pieces = processor.id_to_piece(list(range(len(processor))))
    splits_on_words = processor.normalize("a") == f"{_METASPACE}a" and all(
        map(_METASPACE_WORD_PATTERN.fullmatch, pieces)
    )
    return SentencePieceTokenizer if splits_on_words else None


def _detect_json_tokenizer_class(definition: bytes) -> type[TwoStepTokenizer] | None:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"]
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        not pre_tokenizer
        or config["model"].get("dropout")
        or any(
            step.get("prepend_scheme") == "first"
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        )
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        return None
    is_plain_byte_level = (
        not config["normalizer"]
        and pre_tokenizer["type"] == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
        and pre_tokenizer.get("use_regex", True)
    )
    return ByteLevelTokenizer if is_plain_byte_level else JsonTokenizer


def _bytes_to_unicode(data: bytes) -> str:
    return (
        _BYTE_ALPHABET.take(np.frombuffer(data, np.uint8)).tobytes().decode("utf-16-le")
    )


def _compile_alternation(strings: Iterable[str]) -> re.Pattern:
    """Compile a regex with one capture group that matches any of the strings, longest first."""
    longest_first = sorted(strings, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


def _pre_tokenize_each(
    texts: pa.Array, pre_tokenize: Callable[[str], Iterable[str]]
) -> Tokens:
    arrays = [pa.array(pre_tokenize(text), pa.string()) for text in texts.to_pylist()]
    return Tokens.encode(
        pa.concat_arrays(arrays), lengths_to_offsets(list(map(len, arrays)))
    )


class TwoStepTokenizer(ABC):
    """A per-task tokenizer, loaded lazily so that empty partitions skip the cost."""

    def __init__(self, definition: Broadcast) -> None:
        self._definition = definition
        self._forget()

    @abstractmethod
    def pre_tokens(self, texts: pa.Array) -> Tokens:
        """Split texts into pre-tokens. Each special token is a single pre-token."""

    @abstractmethod
    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        tokens = self.pre_tokens(texts)
        if len(self._known) > _MAX_CACHE_ENTRIES:
            self._forget()
        cache_indices = tokens.find(self._known).copy()
        misses = np.flatnonzero(cache_indices == len(self._known))
        cache_indices[misses] += np.arange(len(misses), dtype=cache_indices.dtype)
        uncached = tokens.distinct.take(misses)
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, self.pieces(uncached)])
        ids = self._known_ids.take(cache_indices[tokens.index])
        return ids.values.to_numpy(), ids.offsets.to_numpy()[tokens.offsets].astype(
            np.int64
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)


class SentencePieceTokenizer(TwoStepTokenizer):
    """A SentencePiece model that adds a prefix space and has no pieces spanning multiple words."""

    def pre_tokens(self, texts: pa.Array) -> Tokens:
        return _pre_tokenize_each(
            texts,
            lambda text: _METASPACE_WORD_PATTERN.findall(self._library.normalize(text)),
        )

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        # SentencePiece adds the prefix space back, unless the remaining string is empty.
        words = [token.removeprefix(_METASPACE) for token in pre_tokens.to_pylist()]
        space_ids = [self._library.piece_to_id(_METASPACE)]
        return pa.array(
            [self._library.encode(word) or space_ids for word in words], _TOKEN_IDS_TYPE
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition.value)


class JsonTokenizer(TwoStepTokenizer):
    """A ``tokenizers`` JSON model that splits texts with its own normalizer and pre-tokenizer."""

    def pre_tokens(self, texts: pa.Array) -> Tokens:
        added_tokens = self._library.get_added_tokens_decoder().values()
        raw_pattern = _compile_alternation(
            token.content for token in added_tokens if not token.normalized
        )
        normalized_to_raw = {
            self._normalize(t.content): t.content for t in added_tokens if t.normalized
        }
        normalized_pattern = _compile_alternation(normalized_to_raw)
        split_words = self._library.pre_tokenizer.pre_tokenize_str

        def pre_tokenize(text: str) -> Iterator[str]:
            for i, segment in enumerate(raw_pattern.split(text)):
                if i % 2:
                    yield _ADDED + segment
                    continue
                for j, part in enumerate(
                    normalized_pattern.split(self._normalize(segment))
                ):
                    if j % 2:
                        yield _ADDED + normalized_to_raw[part]
                    elif part:
                        yield from (_WORD + word for word, _ in split_words(part))

        return _pre_tokenize_each(texts, pre_tokenize)

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        def encode_pre_token(prefixed: str) -> list[int]:
            if prefixed[0] == _ADDED:
                return [self._special_ids[prefixed[1:]]]
            return [piece.id for piece in tokenize(prefixed[1:])]

        tokenize = self._library.model.tokenize
        return pa.array(map(encode_pre_token, pre_tokens.to_pylist()), _TOKEN_IDS_TYPE)

    def _normalize(self, text: str) -> str:
        normalizer = self._library.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._definition.value)

    @cached_property
    def _special_ids(self) -> dict[str, int]:
        added_tokens = self._library.get_added_tokens_decoder()
        return {token.content: token_id for token_id, token in added_tokens.items()}


class ByteLevelTokenizer(JsonTokenizer):
    """Plain byte-level BPE, with pre-tokenization vectorized over a batch of texts."""

    def __init__(self, definition: Broadcast) -> None:
        super().__init__(definition)
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def pre_tokens(self, texts: pa.Array) -> Tokens:
        arrays, counts = [], []
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], max_bytes=SMALL_SLICE_BYTES
        ):
            data, byte_offsets = from_binary(batch["text"])
            char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
            boundaries = self._cuts(
                data.tobytes().decode(), np.searchsorted(char_starts, byte_offsets)
            )
            token_starts = char_starts[np.flatnonzero(boundaries)]
            arrays.append(to_binary(data, token_starts).view(pa.string()))
            counts.append(np.diff(np.searchsorted(token_starts, byte_offsets)))
        return Tokens.encode(
            pa.concat_arrays(arrays), lengths_to_offsets(np.concatenate(counts))
        )

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        data, offsets = from_binary(pre_tokens)
        byte_chars = _bytes_to_unicode(data.tobytes())
        special_ids = {
            _bytes_to_unicode(token.encode()): [token_id]
            for token, token_id in self._special_ids.items()
        }
        tokenize = self._library.model.tokenize
        ids = []
        id_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            word = byte_chars[start:end]
            ids += special_ids.get(word) or [piece.id for piece in tokenize(word)]
            id_offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(id_offsets, np.int32), np.array(ids, np.uint32)
        )

    @cached_property
    def _special(self) -> re.Pattern:
        return _compile_alternation(self._special_ids)

    def _kind_of(self, char: str) -> int:
        """Classify a character via the tokenizer, whose Unicode tables may differ from Python's."""
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        matches = (
            char_class
            for char_class, example in _CHAR_CLASS_EXAMPLES.items()
            if len(pre_tokenize(example + char)) == 1
        )
        return next(matches, _BLANK)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        unseen = np.unique(code_points[char_classes == _UNSEEN])
        self._kinds[unseen] = [self._kind_of(chr(code_point)) for code_point in unseen]
        return self._kinds.take(code_points) if len(unseen) else char_classes

    def _cuts(self, joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token boundaries: one entry per character, plus one for the end."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
        char_classes = self._kinds_of(code_points)
        text_spans = pairwise(text_offsets.tolist())
        special_spans = [
            match.span()
            for span in text_spans
            for match in self._special.finditer(joined_text, *span)
        ]
        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[text_offsets] = hard_boundaries[
            np.array(special_spans, np.int64)
        ] = True

        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word; if a space, attach it to the word.
        is_last_whitespace = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~hard_boundaries[1:-1]
        )
        boundaries[:-2] |= is_last_whitespace
        boundaries[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
        for match in _CONTRACTION.finditer(joined_text):
            start, end = match.span()
            if boundaries[start] and not hard_boundaries[start + 1 : end].any():
                boundaries[start + 1], boundaries[end] = False, True
        for start, end in special_spans:
            boundaries[start + 1 : end] = False
        return boundaries
