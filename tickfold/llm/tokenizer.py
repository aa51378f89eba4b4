"""Batch text tokenization using a tokenizer file from the ``tokenizers`` library.

A byte-level BPE never merges across pre-tokenizer boundaries, and a few words make up most of any
text. Texts are therefore split at guaranteed boundaries, each distinct piece is encoded once, and
the token ids are gathered back in order. Most pieces are single words, which need no further
splitting and go directly to the tokenizer's model. The ids are identical to those from encoding
the full texts, which is the fallback for all other tokenizer types.
"""

import json
import os
import string
from dataclasses import dataclass
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tickfold.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 24 * 1024**2
_PIECES_PER_RUN = 64
_TEXTS_PER_CALL = 256
_PIECES_PER_BATCH = 16_384
_WINDOW_BYTES = 128 * 1024
# Latin, Greek, Cyrillic, Hebrew, Arabic, kana, Han and Hangul letters, unchanged since Unicode 3.
_LETTER_RANGES = [
    *[
        (0x41, 0x5A),
        (0x61, 0x7A),
        (0xC0, 0xD6),
        (0xD8, 0xF6),
        (0xF8, 0x21F),
        (0x1EA0, 0x1EF9),
    ],
    *[(0x391, 0x3A1), (0x3A3, 0x3CE), (0x400, 0x481), (0x5D0, 0x5EA), (0x621, 0x63A)],
    *[
        (0x641, 0x64A),
        (0x3041, 0x3094),
        (0x30A1, 0x30FA),
        (0x4E00, 0x9FA5),
        (0xAC00, 0xD7A3),
    ],
]
_SINGLE_WORD_PATTERN = (
    "^ ?["
    + "".join(f"{chr(first)}-{chr(last)}" for first, last in _LETTER_RANGES)
    + "]+$"
)


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _build_letter_ending_mask() -> np.ndarray:
    """Build a lookup table of the byte pairs that end with a one- or two-byte letter."""
    mask = np.zeros((256, 256), bool)
    for first, last in _LETTER_RANGES:
        for code_point in range(first, min(last + 1, 0x800)):
            mask[..., *chr(code_point).encode()] = True
    return mask


_SPACE = ord(" ")
_IS_WHITE = _build_byte_mask(string.whitespace.encode())
_ENDS_LETTER = _build_letter_ending_mask()
_IS_PUNCTUATION = _build_byte_mask(string.punctuation.encode())
# Leading bytes of characters that are not whitespace in any version of Unicode.
_IS_VISIBLE = _build_byte_mask(
    bytes([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xEF)])
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with each task, and the end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(
        cls, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)


class Encoder:
    """Encodes texts within a Spark task, treating special-token strings as plain text."""

    def __init__(self, vocabulary: Vocabulary):
        self._end_id = vocabulary.end_id
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(vocabulary.definition))
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids followed by the end id. Texts must not be null."""
        encode_fn = (
            self._whole if self._token_bytes is None else self._by_distinct_pieces
        )
        ids, offsets = encode_fn(texts.cast(pa.string()))
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )

    def _whole(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, lengths = [np.empty(0, np.int32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), np.int32))
            lengths.extend(map(len, ids))
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)

    def _by_distinct_pieces(
        self, texts: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _to_buffers(texts)
        boundaries = _find_safe_boundaries(data, text_offsets)
        pieces = _to_string_array(data, boundaries).dictionary_encode()
        # Arrow would otherwise retain its hash table's memory while the ids are gathered.
        pa.default_memory_pool().release_unused()
        ids, offsets = _gather_lists(
            self._each(pieces.dictionary), pieces.indices.to_numpy()
        )
        return ids, offsets[np.searchsorted(boundaries, text_offsets)]

    def _each(self, pieces: pa.StringArray) -> pa.ListArray:
        """Return one list of token ids per piece."""
        is_word = pc.match_substring_regex(pieces, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = pieces.filter(is_word)
        non_words = pieces.filter(~is_word)
        batches = (
            words.slice(n, _PIECES_PER_BATCH)
            for n in range(0, len(words), _PIECES_PER_BATCH)
        )
        ids = np.concatenate(
            [*map(self._of_words, batches), self._of_others(non_words)]
        )
        sizes = pc.binary_length(pa.concat_arrays([words, non_words])).to_numpy()
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(sizes)
        )
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pa.ListArray.from_arrays(id_offsets, ids).take(indices)

    def _of_words(self, words: pa.StringArray) -> np.ndarray:
        """Map words to the byte-level alphabet the model expects and return their flattened ids."""
        data, offsets = _to_buffers(words)
        chars = np.insert(_build_byte_to_char_table()[data], offsets[1:], _SPACE)
        tokens = map(
            self._tokenizer.model.tokenize, chars.tobytes().decode("utf-16-le").split()
        )
        return np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), np.int32)

    def _of_others(self, pieces: pa.StringArray) -> np.ndarray:
        """Return the flattened token ids of pieces that are not single words.

        A space-prefixed word can safely be appended to any piece, which saves a tokenizer call.
        """
        data, offsets = _to_buffers(pieces)
        starts = offsets[:-1]
        second_bytes = data.take(starts + 1, mode="clip")
        can_append = (
            (data[starts] == _SPACE)
            & (np.diff(offsets) > 1)
            & _IS_VISIBLE[second_bytes]
        )
        can_append[::_PIECES_PER_RUN] = False
        return self._whole(
            _to_string_array(data, np.append(starts[~can_append], offsets[-1]))
        )[0]


def _gather_lists(
    lists: pa.ListArray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of ``lists.take(indices)`` without a full per-value index."""
    offsets = np.zeros(len(indices) + 1, np.int32)
    np.cumsum(
        lists.value_lengths().to_numpy()[indices], dtype=np.int32, out=offsets[1:]
    )
    values = np.empty(offsets[-1], np.int32)
    for start in range(0, len(indices), _PIECES_PER_BATCH):
        batch_values = lists.take(
            indices[start : start + _PIECES_PER_BATCH]
        ).values.to_numpy()
        values[offsets[start] :][: len(batch_values)] = batch_values
    return values, offsets


def _build_byte_to_char_table() -> np.ndarray:
    """Map printable bytes to themselves and the rest to consecutive code points from U+0100."""
    is_printable = np.isin(np.arange(256), list(map(ord, ByteLevel.alphabet())))
    return np.where(
        is_printable, np.arange(256), 255 + np.cumsum(~is_printable)
    ).astype("<u2")


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if not (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in definition["added_tokens"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return sizes


def _find_safe_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the pre-tokenizer splits regardless of the preceding text."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_offsets] = True
    is_boundary = is_start.copy()
    # Windows keep the masks small. They overlap by the two bytes that a boundary can depend on.
    for start in range(0, len(data), _WINDOW_BYTES):
        window = slice(start, min(start + _WINDOW_BYTES + 2, len(data)))
        _mark_boundaries(data[window], is_start[window], is_boundary[window])
    return np.flatnonzero(is_boundary).astype(np.int32)


def _mark_boundaries(
    data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    is_whitespace, is_visible, is_punctuation = (
        np.frombuffer(data.tobytes().translate(mask), bool)
        for mask in (_IS_WHITE, _IS_VISIBLE, _IS_PUNCTUATION)
    )
    # The last byte of a whitespace run prefixes the next word if it is a space. Otherwise it
    # forms its own piece.
    is_run_end = is_whitespace[:-1] & is_visible[1:] & ~is_start[1:]
    is_boundary[:-1] |= is_run_end
    is_boundary[1:] |= is_run_end & (data[:-1] != _SPACE)
    punct_offsets = np.flatnonzero(is_punctuation[2:]) + 2
    is_boundary[
        punct_offsets[_ENDS_LETTER[data[punct_offsets - 2], data[punct_offsets - 1]]]
    ] = True


def _to_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their zero-based offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
