"""Small synthetic corpora for tests."""

import random
import string

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = """anchor at blocks bucket class_id content found good hash host ids item keep_id
    kept label leader length log_odds offset owner rank root row rows score site start""".split()


def corpus(spark, rows, partitions=3, **extra_columns):
    """Create a corpus from ``(doc_id, text)`` rows, with optional extra string columns."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    } | {name: pa.array(values, pa.string()) for name, values in extra_columns.items()}
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_NAMES})


def make_labels(spark, label_col, rows):
    return spark.createDataFrame(rows, f"doc_id long, {label_col} int")


def random_words(seed, n_words):
    """Generate a list of random words, with negligible overlap between different seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(n_words)]


def spaced(*parts):
    return " ".join(word for part in parts for word in part)


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def edge_case_rows():
    """Return rows covering nulls, blanks, duplicate rows and ids, extreme ids and a 2.4 MB text."""
    normal_text = spaced(random_words("ordinary", 80))
    return [
        (None, normal_text),
        (None, None),
        (-(2**63), None),
        (1, ""),
        (2, " \t\r\n"),
        (3, normal_text),
        (3, normal_text),
        (4, "one text"),
        (4, "another, with \x00, \u200b, İ, 文字 and 🙂 <|endoftext|>"),
        (5, spaced(random_words("long", 350_000))),
        (2**63 - 1, normal_text),
    ]
