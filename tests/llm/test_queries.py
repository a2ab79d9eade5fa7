"""Test the queries on the sample tables, against reference SQL or by held-out accuracy."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.corpus import fold
from kerbline.llm.statements import get_reference_sql
from tests.llm.corpora import collect_by_doc_id
from tests.support.compare import assert_same_table


@pytest.fixture(scope="module")
def small(sample_data):
    return str(sample_data / "sf0.01")


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_groups, queries.words_left_by_repeats]
)
def test_query_matches_reference_sql(spark, small, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(get_reference_sql(query.__name__)))
    assert_same_table(query(spark, small).toArrow(), expected)


def test_toxicity_on_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert fraction_matching(held_out_df.filter("toxic = 1"), "predicted = 1") > 0.88
    assert fraction_matching(held_out_df.filter("toxic = 0"), "predicted = 0") > 0.99


def test_quality_on_held_out_documents(spark, small):
    labels = queries.read_table(spark, small, "labels").filter(fold(5) == 0)
    held_out_df = queries.quality_scores(spark, small).join(labels, "doc_id")
    assert fraction_matching(held_out_df, "keep = (quality = 1)") > 0.97


def test_languages_on_held_out_documents(spark, small):
    docs = queries.read_table(spark, small, "documents")
    predictions = (
        queries.predicted_languages(spark, small).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        > 0.98
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, small):
    items = [
        row.text.split()
        for row in queries.read_table(spark, small, "benchmark").collect()
    ]
    expected_ids = {
        row.doc_id
        for row in queries.read_table(spark, small, "documents").collect()
        if any(" ".join(item) in " ".join(row.text.split()) for item in items)
    }
    flagged = collect_by_doc_id(
        queries.contaminated_documents(spark, small).filter("contaminated")
    )
    assert expected_ids and flagged.keys() == expected_ids


def test_checksums_match_tokenizer_output(spark, sample_data, ids_of):
    data_dir = str(sample_data / "sf0.001")
    docs = collect_by_doc_id(queries.read_table(spark, data_dir, "documents"))

    def checksum(doc_id, end_id, start, length):
        return zlib.crc32(
            np.array([*ids_of(docs[doc_id].text), end_id], "<u4")[start:][:length]
        )

    stored = collect_by_doc_id(queries.stored_token_ids(spark, data_dir))
    assert stored.keys() == docs.keys()
    assert all(
        row.ids_crc32 == checksum(row.doc_id, 0, 0, None) for row in stored.values()
    )
    for piece in queries.packed_pieces(spark, data_dir).collect():
        assert piece.ids_crc32 == checksum(piece.doc_id, 1, piece.start, piece.length)


def test_page_texts_keep_visible_text_and_strip_scripts(spark, small):
    pages = queries.page_texts(spark, small)
    assert pages.count() == queries.read_table(spark, small, "pages").count()
    assert (
        fraction_matching(
            pages, "contains(text, '\\n\\n©') AND NOT contains(text, 'track(')"
        )
        == 1
    )
