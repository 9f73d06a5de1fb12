"""Tokenize text using a Hugging Face `tokenizers` file."""

import string
import struct
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from meterhouse.llm.arrays import Ragged, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

# A simple word consists of these ASCII and Latin-1 letters, followed by zero or more of these punctuation marks.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = "!#$%&*,.:;?"
# Size limit of each word cache on a worker. Words that don't fit are re-encoded in every batch.
_CACHE_BYTES = 24 << 20


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[pa.Array], Ragged]:
    """Return an executor-side function that encodes each text without special tokens and appends `end_id`.

    The tokenizer file is read on the driver and broadcast, so executors don't need access to it.
    """
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> Ragged:
        ids = _get_encoder(definition.value).encode(texts)
        return Ragged(
            np.insert(ids.values, ids.bounds[1:], end_id),
            lengths_to_offsets(ids.lengths + 1),
        )

    return encode


class _WordCache:
    """Word-to-token-ID cache with no eviction. Backed by Arrow arrays, which use a fifth of the memory of a dict."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        indices = pc.index_in(self._known["word"], dict_encoded.dictionary)
        hits = indices.drop_null().to_numpy()
        misses = np.flatnonzero(
            np.bincount(hits, minlength=len(dict_encoded.dictionary)) == 0
        )
        new_words = dict_encoded.dictionary.take(misses)
        new_ids = pa.array(map(self._encode, new_words.to_numpy(False)), pa.binary())
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(indices.is_valid()).chunks, new_ids]
        )
        if len(misses) and self._known.nbytes < _CACHE_BYTES:
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        original_order = pc.inverse_permutation(np.concatenate([hits, misses]))
        return (
            ids.take(original_order).take(dict_encoded.indices).cast(pa.large_binary())
        )


class Encoder:
    """Tokenizer wrapper that returns the same IDs, several times faster if words can be encoded independently.

    The fast path requires a tokenizer that drops whitespace, folds case and splits punctuation from letters,
    so each distinct word is encoded only once. A probe string detects this; other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self._heads, self._tails = _WordCache(self._encode_word), _WordCache(
            self._encode_word
        )
        probe = self._probe()
        self.word_wise = self._encode_words(
            pa.array([probe])
        ).values.tobytes() == self._encode_text(probe)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text. Texts must not be null."""
        if self.word_wise:
            return self._encode_words(texts)
        return _as_ids(
            pa.array(map(self._encode_text, texts.to_pylist()), pa.large_binary())
        )

    def _encode_words(self, texts: pa.Array) -> Ragged:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        stems = pc.ascii_rtrim(words.dictionary, _MARKS)
        is_simple = pc.equal(pc.utf8_ltrim(stems, _LETTERS), "")
        stem_ids = self._heads.look_up(
            pc.if_else(is_simple, pc.utf8_lower(stems), words.dictionary)
        )
        suffix_ids = self._tails.look_up(
            pc.if_else(is_simple, pc.utf8_ltrim(words.dictionary, _LETTERS), "")
        )
        ids = _as_ids(
            pc.binary_join_element_wise(
                stem_ids, suffix_ids, pa.scalar(b"", stem_ids.type)
            ).take(words.indices)
        )
        return Ragged(
            ids.values,
            ids.bounds[lengths_to_offsets(word_lists.value_lengths().to_numpy())],
        )

    def _encode_word(self, word: str) -> bytes:
        if not word or word.strip(_LETTERS):
            return self._encode_text(word)
        ids = [
            token.id for token in self._model.tokenize(word.translate(self._spellings))
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _spelling(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            letter
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
        )

    def _probe(self) -> str:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = [
            *(f"{letter}n{letter}" for letter in _LETTERS),
            *(f"End{mark} the{mark}." for mark in _MARKS),
        ]
        return " ".join(
            [
                " It's  a\ttest,\n\nof 12 3 .\r\n. in\x0ba\x0crow",
                *words,
                *added_tokens,
                "",
            ]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _as_ids(encoded: pa.Array) -> Ragged:
    offsets = lengths_to_offsets(
        pc.binary_length(encoded).to_numpy() // ID_TYPE.itemsize
    )
    return Ragged(np.frombuffer(encoded.buffers()[2], ID_TYPE, offsets[-1]), offsets)
