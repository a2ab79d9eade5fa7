import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from kerbline.llm.simple8b import BLOCK_IDS, SLOTS, WIDTHS, decode, encode
from kerbline.llm.token_files import (
    Frame,
    read_frame_index,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import corpus, random_words, spaced

# Runs of token IDs at and around the boundary of each slot width.
EDGE_IDS = sorted(
    {(2**bits - delta) % 2**32 for bits in range(33) for delta in range(3)}
)
RUNS = st.lists(
    st.tuples(st.sampled_from(EDGE_IDS), st.sampled_from([1, 1, 2, 7, 61, 300]))
)


def expected_in_file_order(rows, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    return expected


def round_trip(docs, output_dir, tokenizer_path):
    write_token_files(docs, str(output_dir), tokenizer_path, end_id=0)
    return sorted(read_token_files(docs.sparkSession, str(output_dir)).collect())


@given(RUNS, st.data())
@settings(max_examples=300, deadline=None)
def test_frame_round_trips_any_token_range(runs, data):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    frame_bytes = Frame(np.array([7]), np.array([0, len(ids)]), encode(ids)).to_bytes()
    encoded = Frame.from_bytes(frame_bytes).coded
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert len(frame_bytes) % 8 == 0
    assert decode(encoded).tolist() == ids.tolist()
    assert decode(encoded, start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize("selector", [0, *range(3, 13)])
def test_encode_packs_maximum_ids_per_word(selector):
    max_id = max(2 ** int(WIDTHS[selector]) - 2, 0)
    encoded = encode(np.full(BLOCK_IDS, max_id, np.uint32))
    assert encoded.words[0] >> 60 == selector
    assert len(encoded.words) <= -(-BLOCK_IDS // SLOTS[selector])


def test_outlier_id_is_escaped_without_widening_slots():
    encoded = encode(np.array([5, 6, 50_000, 4] + [3] * 16, np.uint32))
    assert encoded.escapes.tolist() == [50_000]
    assert f"{encoded.words.item():o}" == "4" + "3" * 16 + "4765"


def test_files_are_sorted_by_doc_id(spark, tmp_path, tokenizer_path, ids_of):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "9")
    rows = [
        (n, spaced(random_words(n, n % 90)))
        for n in random.Random(7).sample(range(-500, 500), 200)
    ]
    output_dir = tmp_path / "with space"
    assert round_trip(
        corpus(session, rows), output_dir, tokenizer_path
    ) == expected_in_file_order(rows, ids_of)

    doc_ids = []
    for entry in (
        read_frame_index(session, str(output_dir)).orderBy("file", "offset").collect()
    ):
        data = (output_dir / entry.file).read_bytes()[entry.offset :][: entry.size]
        doc_ids += Frame.from_bytes(data).doc_ids.tolist()
    assert doc_ids == sorted(dict(rows)) and len(list(output_dir.glob("*.s8b"))) == 8


def test_ignores_orphan_files_and_raises_on_corruption(spark, tmp_path, tokenizer_path):
    docs = corpus(spark, [(1, "some text")])
    expected = round_trip(docs, tmp_path, tokenizer_path)
    (file,) = tmp_path.glob("*.s8b")
    # Simulate an orphan file from a failed task attempt, then a corrupted frame.
    (tmp_path / "tokens-000000-failed.s8b").write_bytes(b"half a frame")
    assert read_token_files(spark, str(tmp_path)).collect() == expected
    file.write_bytes(file.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), tokenizer_path, end_id=0)


def test_edge_case_rows(
    odd_corpus, odd, empty_corpus, tmp_path, tokenizer_path, ids_of
):
    assert round_trip(
        odd_corpus, tmp_path / "odd", tokenizer_path
    ) == expected_in_file_order(odd, ids_of)
    assert round_trip(empty_corpus, tmp_path / "empty", tokenizer_path) == []
