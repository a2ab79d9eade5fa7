"""Encode texts as token ids using a public tokenizer file."""

import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from kerbline.llm.arrays import sizes_to_offsets, to_binary_array, to_byte_buffer
from kerbline.llm.words import split_into_chunks

# Token ids are stored as little-endian unsigned 32-bit integers, including in binary columns.
ID_TYPE = np.dtype("<u4")

# An encoder's cache of words and their token ids is cleared once it exceeds this size.
_MEMORY_BYTES = 24 * 1024**2
_WORDS_PER_CALL = 32


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(folder, file_name)


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file. Tasks receive its contents, so they don't need the file."""
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """Batch equivalent of ``tokenizer.encode(text, add_special_tokens=False)`` without truncation.

    A byte-level BPE token never spans a word and the whitespace or punctuation after it. Texts can
    therefore be split at those boundaries and only uncached words need tokenizing, which is
    several times faster. Other tokenizers are called on whole texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end_id = end_id
        self._is_cut = _build_safe_split_table(tokenizer)
        self._token_bytes = _token_bytes(tokenizer)
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the text offsets."""
        data, bounds = to_byte_buffer(texts)
        words = split_into_chunks(data, bounds, self._is_cut[_byte_pairs(data)])
        id_bytes, id_bounds = to_byte_buffer(
            self._ids_of(words.distinct).take(words.codes)
        )
        text_bounds = id_bounds[words.bounds] // ID_TYPE.itemsize
        ids = np.insert(id_bytes.view(ID_TYPE), text_bounds[1:], self._end_id)
        return ids, text_bounds + np.arange(len(text_bounds))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _MEMORY_BYTES:
            self._words = self._word_ids = pa.array([], pa.large_binary())
        # Look up the cached words in the batch so the hash table is built from the shorter array.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._tokenize(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._word_ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, batching adjacent words across safe split points."""
        data, bounds = to_byte_buffer(words)
        is_call_boundary = np.ones(len(bounds), bool)
        is_call_boundary[1:-1] = ~self._is_cut[_byte_pairs(data)[bounds[1:-1] - 1]]
        is_call_boundary[::_WORDS_PER_CALL] = True
        # Pass one text per call, or the tokenizer would start threads and oversubscribe the core.
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in to_binary_array(data, bounds[is_call_boundary])
            .view(pa.large_string())
            .to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        if is_call_boundary.all():
            return to_binary_array(ids, sizes_to_offsets(list(map(len, id_lists))))
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
        )


def make_encoder_getter(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get their Python worker's cached encoder.

    A worker reuses its copy of a broadcast variable across tasks. Storing the encoder there means
    each worker loads the tokenizer and warms the word cache once, however small the partitions are.
    """
    broadcast = spark.sparkContext.broadcast({"definition": read_tokenizer(path)})

    def get_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], end_id)
        return worker_state["encoder"]

    return get_encoder


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each adjacent byte pair into a uint16, treating a Latin-1 letter's last byte as "a"."""
    left = data[:-1].astype(np.uint16)
    is_math_sign = (left[1:] == "×".encode()[1]) | (left[1:] == "÷".encode()[1])
    left[1:][(data[:-2] == 0xC3) & ~is_math_sign] = ord("a")
    return left << 8 | data[1:]


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of byte pairs where a text can be split without changing its token ids."""
    is_safe_split = np.zeros((256, 256), bool)
    if _is_plain_byte_level(tokenizer):
        is_safe_split[ord("!") : ord("~") + 1, list(b" \n")] = True
        letters = list(string.ascii_letters.encode())
        punctuation = list(string.punctuation.encode())
        is_safe_split[np.ix_(letters, punctuation)] = True
    for added_token in tokenizer.get_added_tokens_decoder().values():
        is_safe_split.flat[
            _byte_pairs(np.frombuffer(added_token.content.encode(), np.uint8))
        ] = False
    return is_safe_split.reshape(-1)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer emits subword tokens that reproduce the text byte for byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(model.token_to_id(byte) is not None for byte in ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(added_token.content.encode())
    return sizes
