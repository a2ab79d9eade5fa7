import json
from pathlib import Path

import pytest

from kerbline.cli import main
from kerbline.queries.catalog import all_queries
from tests.support.tables import write_files

# The second pickup file is deliberately malformed.
FILES = {
    "trips/1.csv": "h\nr1,v1,2021-04-01 09:00:00,2021-04-01 09:10:00,,,,,3.5\n",
    "deployments/1.csv": "h\nd1,v1,,2021-04-01 08:00:00\n",
    "pickups/1.csv": "h\np1,v1,QA,2021-04-01 12:00:00,\n",
    "pickups/2.csv": "h\np2,v1\n",
    "pickups/3.csv": "h\np3,v1,QB,2021-04-01 13:00:00,\n",
}


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        return main(args), capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end_after_quarantining_malformed_file(run, tmp_path):
    base_args = ["--warehouse", str(tmp_path / "warehouse")]
    import_args = [
        *base_args,
        "--bucket",
        write_files(tmp_path / "in", FILES),
        "--rides-prefix",
        "trips",
    ]

    assert run("check", *import_args) == (1, "pickups/2.csv: 1 bad, from record 2\n")
    exit_code, output = run("refresh", *import_args)
    assert (
        exit_code == 1 and "stopped at pickups/2.csv, record 2 (field_count)" in output
    )
    assert run("show", "QB", *base_args) == (1, "")

    assert run("set-aside", *import_args) == (
        0,
        "set aside pickups/2.csv: record 2 (field_count)\n",
    )
    assert run("import", "--feed", "pickups", *import_args)[0] == 0
    assert (
        run("compact", *base_args)
        == run("cycles", *base_args)
        == run("reports", *base_args)
        == (0, "")
    )
    exit_code, output = run("show", "QB", *base_args)
    assert (exit_code, json.loads(output)["rides"][0]["revenue"]) == (0, "3.5")
    assert run("show", "QB", "--stored", *base_args) == (0, output)
    assert Path(run("export", *base_args)[1].strip()).is_dir()


def test_lists_and_runs_queries(spark, run, awkward_data, tmp_path):
    assert [line.split(":")[0] for line in run("list")[1].splitlines()] == list(
        all_queries()
    )
    output = str(tmp_path / "result")
    assert run(
        "query", "column_profile", "--data", awkward_data, "--output", output
    ) == (0, "")
    assert spark.read.parquet(output).count() == 18
