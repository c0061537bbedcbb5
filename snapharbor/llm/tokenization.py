"""Tokenize documents and split long ones into chunks that fit in a training sequence."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from snapharbor.llm import arrays
from snapharbor.llm.batches import small_batches
from snapharbor.llm.corpus import text
from snapharbor.llm.texts import TextBuffer

ID_TYPE = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_WORDS_PER_CALL = 256

EncodedBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize documents into one row per chunk: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded without special tokens and followed by ``eos_token_id``; a null or empty text yields only that
    id. Documents longer than ``max_tokens`` are split, and only the first chunk can be shorter than the limit.
    ``start`` is the chunk's token offset in the document, and ``ids`` holds little-endian uint32 token ids. The
    tokenizer's JSON file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = (
        _encode_distinct_words
        if _splits_at_spaces(json.loads(tokenizer_json))
        else _encode_whole_texts
    )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or _load_tokenizer(broadcast_json.value)
            parts = list(small_batches([batch]))
            for part, (ids, offsets) in zip(
                parts, encode(tokenizer, [part["text"] for part in parts])
            ):
                yield _chunk_tokens(
                    part["doc_id"],
                    np.insert(ids, offsets[1:], eos_token_id),
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text()).alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _splits_at_spaces(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE whose tokens never cross the space before a word."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and all(
            token["content"].isascii() and " " not in token["content"]
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )


def _encode_whole_texts(tokenizer: Tokenizer, parts: list[pa.Array]) -> EncodedBatches:
    for texts in parts:
        ids = [_encode_text(tokenizer, doc_text) for doc_text in texts.to_pylist()]
        yield np.concatenate(ids), arrays.counts_to_offsets(list(map(len, ids)))


def _encode_distinct_words(
    tokenizer: Tokenizer, parts: list[pa.Array]
) -> EncodedBatches:
    """Encode a batch by tokenizing each distinct word once. Words repeat often, so this avoids most tokenizer work."""
    splits = [_split_before_spaces(TextBuffer.of(texts)) for texts in parts]
    words = pc.dictionary_encode(
        pa.chunked_array([words for words, _ in splits], pa.binary())
    ).combine_chunks()
    vocabulary = TextBuffer.of(words.dictionary)
    word_indices = words.indices.to_numpy()

    # Words that start at a split point can be concatenated in any order without changing their tokens.
    starts = vocabulary.offsets[:-1]
    is_group_start = ~_is_split_point(vocabulary, starts) | (
        np.diff(vocabulary.offsets) < 2
    )
    is_group_start[::_WORDS_PER_CALL] = True
    word_groups = np.split(vocabulary.data, starts[is_group_start][1:])
    ids = np.concatenate(
        [_encode_text(tokenizer, group.tobytes().decode()) for group in word_groups]
    )
    n_bytes = np.bincount(ids)
    n_bytes[n_bytes > 0] = [
        len(tokenizer.id_to_token(token_id))
        for token_id in np.flatnonzero(n_bytes).tolist()
    ]
    token_offsets = np.searchsorted(
        arrays.counts_to_offsets(n_bytes[ids]), vocabulary.offsets
    )
    tokens_per_word = np.diff(token_offsets)

    for _, offsets in splits:
        part_indices, word_indices = np.split(word_indices, offsets[-1:])
        counts = tokens_per_word[part_indices]
        yield ids[
            arrays.concat_ranges(token_offsets[part_indices], counts)
        ], arrays.counts_to_offsets(counts)[offsets]


def _encode_text(tokenizer: Tokenizer, string: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _is_split_point(texts: TextBuffer, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is a space whose next byte cannot start another whitespace character."""
    next_byte = texts.data.take(positions + 1, mode="clip")
    return (
        (texts.data[positions] == ord(" "))
        & (next_byte > ord(" "))
        & ~np.isin(next_byte, _UNICODE_SPACE_LEAD_BYTES)
    )


def _split_before_spaces(texts: TextBuffer) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that keep their leading space. Return the words and each text's offset into them."""
    spaces = np.flatnonzero(texts.data == ord(" "))
    is_word_start = np.zeros(len(texts.data) + 1, bool)
    is_word_start[spaces] = _is_split_point(texts, spaces)
    is_word_start[texts.offsets - 1] = False
    is_word_start[texts.offsets] = True
    bounds = np.flatnonzero(is_word_start)
    return TextBuffer(texts.data, bounds).to_arrow(), np.searchsorted(
        bounds, texts.offsets
    )


def _chunk_tokens(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_chunks = -(-n_tokens // max_tokens)
    row = arrays.parent_indices(n_chunks)
    chunk = arrays.concat_ranges(0, n_chunks)
    end = n_tokens[row] - (n_chunks[row] - 1 - chunk) * max_tokens
    length = np.minimum(end, max_tokens)
    packed_ids = TextBuffer(
        ids.view(np.uint8), arrays.counts_to_offsets(length) * ID_TYPE.itemsize
    ).to_arrow()
    columns = {
        "doc_id": doc_ids.take(row),
        "piece": chunk.astype(np.int32),
        "start": end - length,
        "length": length,
    }
    return pa.RecordBatch.from_pydict({**columns, "ids": packed_ids})
