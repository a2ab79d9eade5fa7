import os
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbline.llm.arrays import iter_chunk_slices
from kerbline.llm.corpus import map_partitions
from kerbline.llm.token_ids import (
    Encoder,
    read_tokenizer,
    vocabulary_path,
    make_encoder_getter,
)
from kerbline.llm.words import tokenize_alphanumeric, ngram_hashes, tokenize_whitespace

FRAGMENTS = [*"ab Z9.,|!'\n\t\r\x0b\x1c\x85\xa0éß×—\u0301\u2003文🙂_"]
FRAGMENTS += ["  ", "'s", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5
)


def to_word_lists(words):
    decoded = [word.decode() for word in words.distinct.take(words.codes).to_pylist()]
    return [decoded[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]


def make_sliced_array(texts):
    """Return the texts as a slice of a larger Arrow array, to mimic a chunk of a batch."""
    return pa.array(["before", *texts, "after"])[1:-1]


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_matches_regex(texts):
    whitespace_split = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    alphanumeric = [regex.findall(r"[\pL\pM\pN]+", text) for text in texts]
    assert (
        to_word_lists(tokenize_whitespace(make_sliced_array(texts))) == whitespace_split
    )
    assert (
        to_word_lists(tokenize_alphanumeric(make_sliced_array(texts))) == alphanumeric
    )


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 12))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(letters, length):
    hashes = ngram_hashes(
        tokenize_whitespace(pa.array([" ".join(letters)])).hashes(), length
    ).tolist()
    ngrams = [tuple(letters[i : i + length]) for i in range(len(letters) - length + 1)]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_chunks_fit_size_limit_or_contain_one_item():
    chunks = iter_chunk_slices(np.array([4, 5, 2, 30, 1, 0, 9]), 10)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
    ]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(file_name, monkeypatch):
    monkeypatch.setattr("kerbline.llm.token_ids._MEMORY_BYTES", 900)
    path = vocabulary_path(file_name)
    encoder = Encoder(read_tokenizer(path), end_id=7)
    tokenizer = Tokenizer.from_file(path)

    @given(TEXTS)
    @settings(max_examples=1500, deadline=None)
    def check(texts):
        ids, offsets = encoder.encode(make_sliced_array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ] == expected

    check()


def test_tasks_on_same_worker_reuse_encoder(spark, tokenizer_path, ids_of):
    get_encoder = make_encoder_getter(spark, tokenizer_path, end_id=7)

    def encode(batches):
        encoder = get_encoder()
        encoder.tasks = getattr(encoder, "tasks", 0) + 1
        for batch in batches:
            ids, _ = encoder.encode(batch["text"])
            yield {
                "worker": [os.getpid()],
                "tasks": [encoder.tasks],
                "ids": [ids.tolist()],
            }

    n_tasks = 2 * spark.sparkContext.defaultParallelism
    texts = spark.range(0, n_tasks, 1, n_tasks).selectExpr(
        "'a few words ' || id AS text"
    )
    actual = map_partitions(
        texts, encode, "worker int, tasks int, ids array<long>"
    ).collect()
    assert [row.ids for row in actual] == [
        [*ids_of(f"a few words {n}"), 7] for n in range(n_tasks)
    ]
    assert sum(row.tasks == 1 for row in actual) == len({row.worker for row in actual})


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        vocabulary_path("any.json")
