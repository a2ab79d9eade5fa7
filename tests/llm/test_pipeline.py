import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    corpus,
    make_labels,
    edge_case_rows,
    random_words,
    spaced,
    with_clashing_columns,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
CLEAN, TOXIC = range(100, 300), range(300, 350)

# The doc_id shared by two different texts in the edge-case rows.
DUPLICATE_ID = 4


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write edge cases, clean documents and rows for each filter to drop. The insult is made up."""
    vocabulary = random_words("vocabulary", 500)
    benchmark_words = random_words("item", 30)
    texts = {
        doc_id: random.Random(doc_id).choices(vocabulary, k=100)
        for doc_id in range(100, 400)
    }
    rows = [(doc_id, spaced(texts[doc_id])) for doc_id in CLEAN]
    rows += [(doc_id, spaced(texts[doc_id], ["grumbo"] * 3)) for doc_id in TOXIC]
    rows += [
        (50, spaced(texts[100]).upper()),
        (360, spaced(texts[101], ["more"])),
        (361, spaced(texts[361], benchmark_words[15:], benchmark_words[:15])),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": with_clashing_columns(corpus(spark, rows + edge_case_rows())),
        "labels": make_labels(
            spark, "toxic", [(n, int(n in TOXIC)) for n in range(100, 340)]
        ),
        "benchmark": corpus(spark, [(1, spaced(benchmark_words))]).withColumnRenamed(
            "doc_id", "item_id"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Return the input DataFrame followed by each stage's output, read back from Parquet."""
    dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    return dfs


def doc_ids(frame):
    return {row.doc_id for row in frame.select("doc_id").collect()}


def test_each_stage_drops_only_expected_documents(results):
    ids = list(map(doc_ids, results))
    assert {
        name: before - after for name, before, after in zip(STAGE_NAMES, ids, ids[1:])
    } == {
        "toxicity": {None, *TOXIC},
        "exact_dedup": {-(2**63), 3, 50},
        "near_dedup": {2, 360},
        "decontamination": {361},
        "packing": set(),
    }


def test_filter_stages_do_not_modify_or_duplicate_rows(results):
    input_df, *_, filtered_df, _ = results
    assert all(df.schema == input_df.schema for df in results[:-1])
    assert filtered_df.exceptAll(input_df).isEmpty()
    unique_id_df = filtered_df.filter(f"doc_id != {DUPLICATE_ID}")
    assert unique_id_df.count() == len(doc_ids(unique_id_df))


def test_keeps_distinct_texts_with_same_id(results):
    actual = (
        results[-2]
        .filter(f"doc_id = {DUPLICATE_ID}")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(actual) == sorted(
        row for row in edge_case_rows() if row[0] == DUPLICATE_ID
    )


def test_run_applies_all_stages(spark, data_dir, results):
    assert doc_ids(corpus_pipeline.run(spark, data_dir)) == doc_ids(results[-1])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, odd_corpus, empty_corpus, name, stage
):
    output_ids = doc_ids(stage(spark, odd_corpus, data_dir))
    assert {4, 5} <= output_ids and None not in output_ids, name
    assert stage(spark, empty_corpus, data_dir).collect() == []
