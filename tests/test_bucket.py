"""Tests for listing, reading and writing bucket files. The malformed quoting is synthetic."""

import random
import re

import pytest
from pyspark.errors import PythonException

from kerbline.functions.csv_dialect import STRICT
from kerbline.functions.free_form import FREE_FORM
from kerbline.schemas import BUCKET_RECORD_SCHEMA
from kerbline.sources.bucket import Bucket
from kerbline.sources.data_folder import DataFolder
from kerbline.sources.tables import create_local_df
from tests.support.tables import collect_rows, write_files

OBJECT_KEYS = [
    "rides/1.csv",
    "rides/_2.csv",
    "rides/3.CSV",
    "rides/a b/4.txt",
    "rides/x.csv/5.csv",
]
OBJECT_KEYS += ["rides_old.csv", "Rides/6.csv", "archive/rides/7.csv"]


def names(files_df):
    return sorted(row.file_name for row in files_df.collect())


@pytest.fixture
def bucket(spark, tmp_path):
    return Bucket(
        spark,
        write_files(tmp_path / "my bucket", dict.fromkeys(OBJECT_KEYS, "header\n")),
    )


def test_with_prefix_matches_string_prefix_not_directory(bucket):
    assert names(bucket.with_prefix("rides")) == sorted(OBJECT_KEYS[:6])
    assert names(bucket.with_prefix("rides/a")) == ["rides/a b/4.txt"]
    assert names(bucket.with_prefix("")) == sorted(OBJECT_KEYS)
    assert names(bucket.with_prefix("rides/", "rides", "Rides")) == sorted(
        OBJECT_KEYS[:7]
    )
    assert names(bucket.with_prefix("nothing/here")) == []


def test_with_suffix_is_not_recursive(bucket):
    assert names(bucket.with_suffix("rides", ".csv")) == ["rides/1.csv", "rides/_2.csv"]
    assert names(bucket.with_suffix("", ".csv")) == ["rides_old.csv"]


def test_read_handles_empty_files_blank_lines_and_missing_trailing_newline(
    spark, tmp_path
):
    bucket = Bucket(spark, write_files(tmp_path, {"a": "", "b": 'h\n\n"x\ny"'}))
    assert collect_rows(bucket.read(bucket.with_prefix(""))) == [
        ("b", 1, "h"),
        ("b", 2, ""),
        ("b", 3, '"x\ny"'),
    ]


@pytest.mark.parametrize("range_bytes", [None, 1000, 37])
def test_records_round_trip_for_any_range_size(
    spark, tmp_path, awkward_data, range_bytes
):
    records = DataFolder(spark, awkward_data).bucket_records
    bucket = Bucket(spark, tmp_path.as_uri(), range_bytes)
    bucket.write(records)
    assert collect_rows(bucket.read(bucket.with_prefix(""))) == collect_rows(records)


def test_writes_large_files_in_parallel(
    slicing_spark, tmp_path, awkward_data, monkeypatch
):
    monkeypatch.delattr("kerbline.sources.file_tasks.write_files")
    records = DataFolder(slicing_spark, awkward_data).bucket_records
    bucket = Bucket(slicing_spark, str(tmp_path))
    bucket.write(records)
    assert collect_rows(bucket.read(bucket.with_prefix(""))) == collect_rows(records)


def test_write_does_not_overwrite_existing_file(spark, bucket):
    with pytest.raises(FileExistsError, match="rides_old.csv"):
        bucket.write(
            create_local_df(spark, [("rides_old.csv", 1, "new")], BUCKET_RECORD_SCHEMA)
        )


@pytest.mark.parametrize("name", ["../outside.csv", "/absolute.csv", "a//b.csv"])
def test_write_rejects_path_traversal(spark, tmp_path, name):
    records = create_local_df(spark, [(name, 1, "h")], BUCKET_RECORD_SCHEMA)
    with pytest.raises(PythonException, match="not a plain path"):
        Bucket(spark, str(tmp_path / "in")).write(records)


@pytest.mark.parametrize("step", [1, 2, 3, 7, 20])
@pytest.mark.parametrize("dialect", [STRICT, FREE_FORM], ids=["strict", "free form"])
def test_byte_range_read_matches_sequential_read(spark, tmp_path, step, dialect):
    rng = random.Random(step)
    alphabets = ['a,"\n', 'a,"\n\r', ['"', '","', "\n", '"\n"', "a\n"]]
    files = {
        f"{i}.csv": "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(40)))
        for i in range(300)
    }
    eol_chars, eol_pattern = (
        ("\r\n", "(?:\r\n?|\n)") if dialect.ends_lines_at_cr else ("\n", "\n")
    )
    record_pattern = dialect.record_pattern.replace('[^",]', f'[^",{eol_chars}]')
    expected = []
    for name, text in files.items():
        terminated = text + "\n" * (text[-1:] not in eol_chars)
        records = re.findall(
            f"(?:{record_pattern}|[^{eol_chars}]*){eol_pattern}", terminated
        )
        expected += [
            (name, record_no, record[:-1])
            for record_no, record in enumerate(records, 1)
        ]

    bucket = Bucket(spark, write_files(tmp_path, files), step)
    assert collect_rows(bucket.read(bucket.with_prefix(""), dialect)) == sorted(
        expected
    )


def test_quoted_field_can_span_multiple_byte_ranges(spark, tmp_path):
    field = '"' + 'a line, with ""quotes""\n' * 5000 + '"'
    lines = ["h", f"k1,{field},x", 'k2,"stray', *["k3,plain"] * 5000, 'k4,"last"']
    bucket = Bucket(
        spark, write_files(tmp_path, {"a": "\n".join(lines)}), range_bytes=100
    )
    actual = collect_rows(
        bucket.read(bucket.with_prefix("")), "record_no", "record_text"
    )
    assert actual == list(enumerate(lines, 1))


def test_oversized_record_raises_instead_of_marking_file_invalid(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("kerbline.sources.file_tasks.LONGEST_VALUE_BYTES", 1000)
    text = 'h\n"' + "x\n" * 1000 + '"\n'
    bucket = Bucket(spark, write_files(tmp_path, {"a": text}), range_bytes=100)
    with pytest.raises(
        PythonException, match="a: the record that ends at byte 2005 is too long"
    ):
        bucket.read(bucket.with_prefix("")).collect()
