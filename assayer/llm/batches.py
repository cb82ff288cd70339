"""Array helpers for processing Arrow batches of text on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

# Large slices reprocess fewer distinct tokens. Small slices keep their arrays in the CPU cache.
SLICE_BYTES = 4 << 20
SMALL_SLICE_BYTES = 1 << 18

_BATCH_ROWS = 1000

# An odd constant with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = SLICE_BYTES
) -> Batches:
    """Slice batches by row, limiting ``column`` to ``max_bytes`` plus one value per slice."""
    for batch in batches:
        # Workers are reused and would otherwise retain the peak memory of earlier tasks.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        slice_starts = np.unique(byte_offsets // max_bytes, return_index=True)[1]
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row of the record batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(rows: Iterable[Sequence], schema: pa.Schema) -> Batches:
    """Group rows into record batches, flushing early when binary data reaches ``SLICE_BYTES``."""

    def build_batch(chunk: list[Sequence]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)
        ]
        return pa.record_batch(columns, schema=schema)

    pending_rows, pending_bytes = [], 0
    for row in rows:
        pending_rows.append(row)
        pending_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if len(pending_rows) == _BATCH_ROWS or pending_bytes >= SLICE_BYTES:
            yield build_batch(pending_rows)
            pending_rows, pending_bytes = [], 0
    if pending_rows:
        yield build_batch(pending_rows)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    The tokens of text i are ``distinct[index[offsets[i]:offsets[i+1]]]``. Expensive operations
    run once on ``distinct``, and their results are mapped back to the texts through ``index``.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def encode(cls, tokens: pa.Array, offsets: np.ndarray) -> Tokens:
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def find(self, vocab: pa.Array) -> np.ndarray:
        """Return each distinct token's index in ``vocab``, or ``len(vocab)`` if it is missing."""
        return pc.index_in(self.distinct, vocab).fill_null(len(vocab)).to_numpy()


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        (words, offsets)
        if nonempty.all()
        else (words.filter(nonempty), lengths_to_offsets(nonempty)[offsets])
    )


def split_words(texts: pa.Array) -> Tokens:
    """Tokenize texts on ASCII whitespace, lowercasing only ASCII letters."""
    return Tokens.encode(*_split_into_words(texts))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> np.uint64(32)
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per ``split_words`` token, and each text's offset into the hashes.

    Most words fit in 16 bytes and are hashed from their first and last eight bytes, read as
    integers. Longer words fall back to xxHash.
    """
    words, offsets = _split_into_words(texts)
    data, byte_offsets = from_binary(words)
    lengths = np.diff(byte_offsets)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", data.tobytes() + bytes(8), strides=1
    )
    prefixes = uint64_windows[byte_offsets[:-1]] & _LOW_BYTE_MASKS.take(
        lengths, mode="clip"
    )
    hashes = _mix_hashes(_mix_hashes(prefixes) + lengths.view(np.uint64))
    long_idx = np.flatnonzero(lengths > 8)
    hashes[long_idx] = _mix_hashes(
        hashes[long_idx] + uint64_windows[byte_offsets[long_idx + 1] - 8]
    )
    for i in long_idx[lengths[long_idx] > 16]:
        hashes[i] = xxhash.xxh3_64_intdigest(
            data[byte_offsets[i] : byte_offsets[i + 1]]
        )
    return hashes, offsets


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each sliding window of ``n`` word hashes, indexed by start position."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for shift in range(n):
        hashes += word_hashes[shift : shift + count]
        _mix_hashes(hashes)
    return hashes
