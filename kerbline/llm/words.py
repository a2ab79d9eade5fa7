"""Tokenize batches of texts into words, and hash words and n-grams.

All operations are vectorized. Python code runs at most once per distinct word in a batch.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbline.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    to_byte_buffer,
    mix64,
    concat_ranges,
)


class TokenizedTexts(NamedTuple):
    """The concatenated, dictionary-encoded words of a batch of texts.

    Attributes:
        distinct: The distinct words, as bytes.
        codes: Index of each word in ``distinct``.
        bounds: Word offsets. Text ``i`` covers the range ``[bounds[i], bounds[i + 1])``.
        begins: Start byte offset of each word in the concatenated texts.
        ends: Exclusive end byte offset of each word.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def lower_cased(self) -> pa.Array:
        """Return ``distinct`` as lower-cased strings, which may contain duplicates."""
        return pc.utf8_lower(self.distinct.view(pa.large_string()))

    def hashes(self, *, fold_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary = (
            self.lower_cased().view(pa.large_binary()) if fold_case else self.distinct
        )
        digests = map(
            xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(vocabulary))[self.codes]

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of each ``length``-word n-gram within a text."""
        sizes = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(sizes)), sizes), concat_ranges(
            self.bounds[:-1], sizes
        )


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    data, bounds = to_byte_buffer(texts)
    return _tokenize_by_mask(
        data, bounds, (data != ord(" ")) & ~is_between(data, "\t", "\r")
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into runs of Unicode letters, marks and digits."""
    data, bounds = to_byte_buffer(texts)
    word_mask = is_between(data | 0x20, "a", "z") | is_between(data, "0", "9")
    non_ascii = np.flatnonzero(data >= 0x80)
    character_bounds = np.append(
        np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii)
    )
    characters = to_binary_array(data[non_ascii], character_bounds).dictionary_encode()
    categories = [
        unicodedata.category(char.decode())[0]
        for char in characters.dictionary.to_pylist()
    ]
    is_word_char = np.array([category in "LMN" for category in categories], bool)[
        characters.indices.to_numpy()
    ]
    word_mask[non_ascii] = np.repeat(is_word_char, np.diff(character_bounds))
    return _tokenize_by_mask(data, bounds, word_mask)


def split_into_chunks(
    data: np.ndarray, bounds: np.ndarray, split_after: np.ndarray
) -> TokenizedTexts:
    """Split texts after each flagged byte, keeping all bytes. ``split_after`` omits the last byte."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        to_binary_array(data, offsets), bounds, offsets[:-1], offsets[1:]
    )


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position, in ``log(length)`` passes."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] + np.uint64(covered)) + hashes[step:]
        covered += step
    return hashes


def _tokenize_by_mask(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[bounds] = False
    begins = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return _dictionary_encode(
        to_binary_array(data[word_mask], sizes_to_offsets(ends - begins)),
        bounds,
        begins,
        ends,
    )


def _dictionary_encode(
    words: pa.Array, bounds: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    word_bounds = np.searchsorted(begins, bounds)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), word_bounds, begins, ends
    )
