"""Represent a batch of texts as one contiguous byte buffer, with words stored as offsets into it."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapharbor.llm.arrays import (
    mix_hash64,
    counts_to_offsets,
    concat_ranges,
    span_mask,
    segment_sums,
)

_BLOCK = 8
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(_BLOCK + 1)], np.uint64)

# UTF-8 prefixes of Latin-1 symbols (U+0080 to U+00BF) and of general and CJK punctuation (U+2000 and U+3000 onwards).
_LATIN_SIGNS = 0xC2
_PUNCTUATION_PREFIXES = (0xE280, 0xE281, 0xE380)


class TextBuffer:
    """Texts stored contiguously in ``data``. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        padded = np.concatenate([data, np.zeros(2 * _BLOCK, np.uint8)])
        self.data = padded[: len(data)]
        self.offsets = offsets
        # Strided view that reads the eight bytes at each position as one uint64.
        self.blocks = np.ndarray(len(data) + _BLOCK, "<u8", padded, strides=(1,))

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a buffer from a string or binary column, which must not contain nulls."""
        _, offsets, data = column.buffers()
        offset_dtype = (
            np.int64
            if column.type in (pa.large_binary(), pa.large_string())
            else np.int32
        )
        offsets = np.frombuffer(offsets, offset_dtype, column.offset + len(column) + 1)[
            column.offset :
        ].astype(np.int64)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        lengths = ends - starts
        hashes = mix_hash64(
            self.blocks[starts] & _LOW_BYTES[np.minimum(lengths, _BLOCK)]
        ) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > _BLOCK)
        n_extra_blocks = (lengths[long_spans] - 1) // _BLOCK
        span = np.repeat(long_spans, n_extra_blocks)
        byte_offset = concat_ranges(1, n_extra_blocks) * _BLOCK
        blocks = (
            self.blocks[starts[span] + byte_offset]
            & _LOW_BYTES[np.minimum(lengths[span] - byte_offset, _BLOCK)]
        )
        hashes[long_spans] += segment_sums(
            mix_hash64(blocks + mix_hash64(byte_offset)),
            counts_to_offsets(n_extra_blocks),
        )
        return hashes


class Words(NamedTuple):
    """Word boundaries within a ``TextBuffer``.

    Word ``j`` spans bytes ``starts[j]:ends[j]``. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``.
    """

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.texts.hashes(self.starts, self.ends)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def joined(self, mask: np.ndarray | None = None) -> "Words":
        """Rebuild the texts with single spaces between words, optionally keeping only the words in ``mask``."""
        mask = np.ones(len(self.starts), bool) if mask is None else mask
        starts = self.starts[mask]
        ends = self.ends[mask]
        offsets = counts_to_offsets(mask)[self.offsets]
        has_next = np.ones(len(starts), bool)
        has_next[offsets[offsets > 0] - 1] = False
        data = self.texts.data[span_mask(starts, ends + has_next, len(self.texts.data))]
        bounds = counts_to_offsets(ends + has_next - starts)
        data[bounds[1:][has_next] - 1] = ord(" ")
        return Words(
            TextBuffer(data, bounds[offsets]),
            bounds[:-1],
            bounds[1:] - has_next,
            offsets,
        )


def split_on_whitespace(column: pa.Array, lower_ascii: bool = False) -> Words:
    """Split texts into words on ASCII whitespace, optionally lowercasing ASCII letters."""
    texts = TextBuffer.of(column)
    if lower_ascii:
        texts.data += _in_char_range(texts.data, "A", "Z") * np.uint8(
            ord("a") - ord("A")
        )
    return _words_from_mask(
        texts, (texts.data != ord(" ")) & ~_in_char_range(texts.data, "\t", "\r")
    )


def split_normalized_words(column: pa.Array) -> Words:
    """Lowercase valid UTF-8 strings and split them into words on whitespace and punctuation."""
    texts = TextBuffer.of(pc.utf8_lower(column))
    data = texts.data
    in_word = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )
    in_word[np.flatnonzero(data == _LATIN_SIGNS)[:, None] + np.arange(2)] = False
    char_starts = np.flatnonzero(data >= 0xE0)
    punctuation_starts = char_starts[
        np.isin(
            data[char_starts].astype(np.int32) << 8 | data[char_starts + 1],
            _PUNCTUATION_PREFIXES,
        )
    ]
    in_word[punctuation_starts[:, None] + np.arange(3)] = False
    return _words_from_mask(texts, in_word)


def _in_char_range(data: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    return (data >= ord(min_char)) & (data <= ord(max_char))


def _words_from_mask(texts: TextBuffer, in_word: np.ndarray) -> Words:
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(texts, starts, ends, np.searchsorted(starts, texts.offsets))
