"""Token ids of whole texts, from a vocabulary file of the tokenizers library.

A byte-level tokenizer never merges across the borders of its split pattern. So texts are cut into words at places
that are certain to be such borders, the library encodes each distinct word once per task, and Arrow strings the
results together. The ids are the same as if the library had been given each text whole, which is what happens with
any other kind of tokenizer.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tillwatch.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    slice_texts_by_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Some documents' ids, all their token ids end to end, and the offsets into those.
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]

_TEXT_BYTES_AT_ONCE = 2 << 20
_NEW_WORD_BYTES_AT_ONCE = 64 << 10
_WORDS_PER_STRING = 256
_MAX_REMEMBERED_BYTES = 16 << 20

# UTF-8 bytes: ASCII white space, ASCII letters, marks that often follow a word, and the last byte but one of
# every white space character beyond ASCII.
_SPACES = b" \t\n\r"
_LETTERS = bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)])
_MARKS = b".,;:!?"
_INSIDE_WIDE_SPACES = b"\xc2\x80\x81\x9a"


class Vocabulary:
    """A vocabulary file, read on the machine that starts the job; by default the standard one in TOKENIZER_DIR."""

    def __init__(self, path: str | None = None):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        tokenizer = Tokenizer.from_str(self.definition)
        ids = tokenizer.get_vocab()
        self.by_words = _is_plain_byte_level(tokenizer)
        self.token_bytes = np.zeros(max(ids.values()) + 1, np.int32)
        self.token_bytes[list(ids.values())] = [len(token) for token in ids]

    def __len__(self) -> int:
        return len(self.token_bytes)


def mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the bytes at which the split pattern is sure to start anew.

    Those are white space that follows something else, and a punctuation mark that follows an ASCII letter.
    """

    def among(values: np.ndarray, wanted: bytes) -> np.ndarray:
        return np.frombuffer(
            values.tobytes().translate(bytes(byte in wanted for byte in range(256))),
            bool,
        )

    at = np.flatnonzero(among(data[2:], _SPACES + _MARKS)) + 2
    before = data[at - 1]
    after_space = (before <= 0x20) | (
        (before >= 0x80) & among(data[at - 2], _INSIDE_WIDE_SPACES)
    )
    starts = np.zeros(len(data) + 1, bool)
    starts[at] = np.where(
        among(data[at], _SPACES), ~after_space, among(before, _LETTERS)
    )
    return starts


class Encoder:
    """Encodes the texts of one task. The string of a special token inside a text becomes that token."""

    def __init__(self, vocabulary: Vocabulary):
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = vocabulary.by_words
        self._token_bytes = vocabulary.token_bytes
        self._forget()

    def documents(
        self, batches: Iterable[pa.RecordBatch], end_id: int
    ) -> Iterator[EncodedBatch]:
        """The rows of ``doc_id`` and ``text``, a few at a time, with ``end_id`` after each text."""
        for batch in batches:
            for run in slice_texts_by_bytes(batch["text"], _TEXT_BYTES_AT_ONCE):
                ids, offsets = self.encode(batch["text"][run])
                yield batch["doc_id"][run], np.insert(
                    ids, offsets[1:], end_id
                ), offsets + np.arange(len(offsets))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets at which each text starts and the last one ends."""
        data, text_offsets = flatten_bytes(texts)
        starts = (
            mark_word_starts(data) if self._by_words else np.zeros(len(data) + 1, bool)
        )
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, distinct: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        places = pc.index_in(distinct, self._words).fill_null(-1).to_numpy().copy()
        new = distinct.filter(places < 0)
        places[places < 0] = np.arange(len(self._words), len(self._words) + len(new))
        encoded = [
            self._encode_new(new[run])
            for run in slice_texts_by_bytes(new, _NEW_WORD_BYTES_AT_ONCE)
        ]
        self._words, self._ids = pa.concat_arrays([self._words, new]), pa.concat_arrays(
            [self._ids, *encoded]
        )
        return self._ids.take(places)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """A call to the library costs more than a word does, so words are strung together wherever that is safe."""
        if not self._by_words:
            return to_binary_array(*self._ask_library(words))
        data, offsets = flatten_bytes(words)
        breaks = ~mark_word_starts(data)[offsets]
        breaks[::_WORDS_PER_STRING] = True
        ids, _ = self._ask_library(to_binary_array(data, offsets[breaks]))
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer splits by the standard pattern and its tokens spell out exactly the text's bytes."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(symbol) is not None for symbol in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added
        )
        and all(
            token.content.isascii()
            and not set(token.content.encode()) & set(_SPACES + _MARKS)
            for token in added
        )
    )
