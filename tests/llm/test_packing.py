import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbline.llm.packing import HarmonicBins, pack_sequences, explode_pieces
from tests.llm.corpora import corpus, random_words, spaced

LENGTHS = st.lists(st.integers(1, 150), max_size=120)


def pack_lengths(lengths, max_padding):
    packer = HarmonicBins(60, max_padding)
    full_bins = [
        pieces
        for doc_id, n in enumerate(lengths)
        for pieces in packer.add(doc_id, np.arange(n))
    ]
    return full_bins, packer.close()


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@given(LENGTHS, st.sampled_from([0, 0.03, 1]))
def test_full_bin_piece_count_matches_size_class(lengths, max_padding):
    full_bins, remaining_bins = pack_lengths(lengths, max_padding)
    assert all(
        60 // len(piece.ids) == len(pieces) for pieces in full_bins for piece in pieces
    )
    assert all(
        sum(len(piece.ids) for piece in pieces) <= 60
        for pieces in full_bins + remaining_bins
    )
    packed = sorted(
        (p.doc_id, n)
        for pieces in full_bins + remaining_bins
        for p in pieces
        for n in p.ids
    )
    assert packed == [
        (doc_id, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


@given(LENGTHS)
def test_unlimited_padding_splits_only_oversized_documents(lengths):
    full_bins, remaining_bins = pack_lengths(lengths, max_padding=1)
    assert sum(map(len, full_bins + remaining_bins)) == sum(
        -(-length // 60) for length in lengths
    )


def test_packs_every_token_once_with_low_padding(spark, tokenizer_path, ids_of):
    rng = random.Random(6)
    rows = [
        (n, spaced(random_words(n, int(rng.lognormvariate(5, 1))))) for n in range(600)
    ]
    sequences_df = pack_sequences(
        corpus(spark, rows), tokenizer_path, end_id=1, pad_id=9
    )
    tokens_by_doc = defaultdict(list)
    for piece in explode_pieces(sequences_df).orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
    assert tokens_by_doc == {doc_id: [*ids_of(text), 1] for doc_id, text in rows}

    sequences = sequences_df.collect()
    assert len({seq.sequence_id for seq in sequences}) == len(sequences)
    assert sum(seq.n_tokens for seq in sequences) > 0.97 * 2048 * len(sequences)
    for seq in sequences:
        ends = [piece.offset + piece.length for piece in seq.pieces]
        assert [piece.offset for piece in seq.pieces] + [seq.n_tokens] == [0, *ends]
        assert all(
            piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in seq.pieces
        )
        padding = 0 if seq.n_tokens.bit_count() == 1 else 2048 - seq.n_tokens
        assert decode_token_ids(seq.ids)[seq.n_tokens :] == [9] * padding


def test_packing_does_not_shuffle(odd_corpus, tokenizer_path, capsys):
    explode_pieces(pack_sequences(odd_corpus, tokenizer_path, end_id=1)).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_edge_case_rows(odd_corpus, odd, empty_corpus, tokenizer_path, ids_of):
    pieces = explode_pieces(
        pack_sequences(odd_corpus, tokenizer_path, end_id=1)
    ).collect()
    actual = [
        (p.doc_id, *indexed_token)
        for p in pieces
        for indexed_token in enumerate(decode_token_ids(p.ids), p.start)
    ]
    expected = [
        (n, *indexed_token)
        for n, text in odd
        for indexed_token in enumerate([*ids_of(text), 1])
    ]
    assert sorted(actual) == sorted(expected)
    assert pack_sequences(empty_corpus, tokenizer_path, end_id=1).collect() == []


def test_rejects_invalid_capacity(empty_corpus, tokenizer_path):
    with pytest.raises(ValueError, match="capacity"):
        pack_sequences(empty_corpus, tokenizer_path, end_id=1, capacity=0)
