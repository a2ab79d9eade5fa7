"""Tests for importing free-form CSV files. The malformed files are synthetic."""

import math
from kerbline.queries.imports import import_free_form_values
from tests.support.tables import at_hour, collect_rows, write_data_folder, write_files

FILES = {
    "deployments/0.csv": "",
    "deployments/1.csv": (
        '\ufeff"a header\r\nof two lines"\r'
        'd1,a"\r"é,Thu Apr 1 17:00:00 JST 2021,"April 1, 2021 1:30 PM europe/paris"\r\n'
        'd2,"",2021.091 allballs,J2459306 07:30:00+07:30:00\n'
        "d1,repeated,,"
    ),
    "rides.txt": "h\nr1,v,20210401T030000-05,4/1/21 2:00 PST8PDT,,,,, -INF\t\r",
}
BAD_FILES = {
    "deployments/latin1 header": ("clé\nd,v,,\n".encode("latin-1"), 1, "encoding"),
    "deployments/utf16": ("h\nd,v,,\n".encode("utf-16-le"), 1, "encoding"),
    "deployments/cut character": ("h\nd,v,,\nd,é".encode()[:-1], 3, "encoding"),
    "deployments/blank line": (b"h\rd,v,,\r\r\ne,v,,", 3, "field_count"),
    "deployments/open quote": (b'h\nd,v,,\ne,5" wheel,,\nf,v,,\n', 3, "quoting"),
}


def test_reassembles_and_loads_chunked_files(spark, tmp_path):
    chunks = [
        (name, -len(text) + offset, text.encode()[offset : offset + 5])
        for name, text in FILES.items()
        for offset in range(0, len(text.encode()) + 1, 5)
    ]
    strict_records = [
        ("pickups.csv", 1, "h"),
        ("pickups.csv", 2, "p1,v,Q,2021-04-01 05:00:00,"),
    ]
    data_dir = write_data_folder(
        tmp_path, free_form_files=chunks, bucket_records=strict_records
    )
    result_df = import_free_form_values(spark, data_dir)
    task_cols = "key_value", "vehicle_id", "time_task_created", "time_task_resolved"
    assert collect_rows(result_df.filter("feed != 'rides'"), *task_cols) == [
        ("d1", "a\né", at_hour(8), at_hour(11.5)),
        ("d2", "", at_hour(0), at_hour(0)),
        ("p1", "v", at_hour(5), None),
    ]
    ride_cols = "time_ride_start", "time_ride_end", "gross_amount"
    assert collect_rows(result_df.filter("feed = 'rides'"), *ride_cols) == [
        (at_hour(8), at_hour(9), -math.inf)
    ]
