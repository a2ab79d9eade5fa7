"""Generate a small random fleet dataset with a high rate of edge cases.

All data is synthetic, including the deliberately malformed CSV records.
"""

import random
from datetime import UTC, datetime, timedelta, timezone

NAN, INFINITY = float("nan"), float("inf")

# "busy" is a hot key with a third of all rows. "roamer" has no pickups, and "rare" has very few.
VEHICLES = [
    *["busy"] * 7,
    "roamer",
    "roamer",
    "rare",
    "rare",
    "rare",
    None,
    "",
    "a",
    "A",
    " a",
]
VEHICLES += ["Ａ", "\U0001f6f4", 'say "hi",\nthen\\go', "b"]
CODES = [None, "", "QA", "qa", "QB", 'Q"\\,C', "Ｑ", "\U0001f4f7"]
AMOUNTS = [
    None,
    None,
    0.0,
    -0.0,
    -2.5,
    0.005,
    1.005,
    2.5,
    2.5,
    2.5,
    4.0,
    7.25,
    99.0,
    5e-4,
    1.2e7,
]
EDGE_CASE_COORDINATES = [
    None,
    0.0,
    -0.0,
    90.0,
    91.0,
    -180.0,
    181.0,
    1e300,
    NAN,
    INFINITY,
]
MALFORMED_SUFFIXES = [",extra", '"open', 'mid"quote', "1.5d", "08:00:00"]
MALFORMED_SUFFIXES += ["2025-04-31 08:00:00", '""', '"3,4"']

# Timestamps use a coarse interval so that ties are common.
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
TIME_STEP = timedelta(hours=12)
NUM_TIME_STEPS = 110


def generate_edge_case_fleet(seed):
    """Return generated rows for each input table, keyed by table name."""
    return _FleetGenerator(random.Random(seed)).tables()


class _FleetGenerator:
    def __init__(self, rng):
        self.chance = rng
        self.task_times = []

    def tables(self):
        row_factories = {
            "pickups": self.pickup,
            "deployments": self.deployment,
            "rides": self.ride,
        }
        tables = {
            "bucket_records": [
                ("notes.txt", 1, "no feed"),
                ("Rides/1.csv", 1, "other case"),
            ]
        }
        for feed, make_row in row_factories.items():
            row_count = {"pickups": 70, "deployments": 150, "rides": 600}[feed]
            tables[feed] = [make_row(f"k{i}") for i in range(row_count)]
            tables[f"staged_{feed}"] = self.staged(
                self.incoming(make_row, tables[feed])
            )
            tables["bucket_records"] += self.files(
                feed, self.incoming(make_row, tables[feed])
            )
        qr_codes = [*CODES[1:], "unknown", "Qbusy", "Qbusy", "Qrare", "Qa"]
        requests = [(i, self.chance.choice(qr_codes), self.tick()) for i in range(60)]
        tables["report_requests"] = requests + requests[:9]
        return tables

    def rarely(self, probability):
        return self.chance.random() < probability

    def tick(self):
        return START_TIME + self.chance.randrange(NUM_TIME_STEPS) * TIME_STEP

    def when(self, vehicle):
        """Return a random timestamp, often within a microsecond of one of the vehicle's tasks."""
        task_times = [
            time
            for vehicle_id, time in self.task_times
            if vehicle_id == vehicle and time
        ]
        if self.rarely(0.01):
            return datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
        time = (
            self.chance.choice(task_times)
            if task_times and self.rarely(0.35)
            else self.tick()
        )
        jitter_micros = self.chance.choice(
            [0] * 9 + [-1, 1, 3_600_000_000, 9_000_500_000]
        )
        return time + timedelta(microseconds=jitter_micros)

    def around(self, time):
        minutes = self.chance.choice(
            [0, 0, 0, -720, -5, 7, 7.5, 20, 60, 120, 180, 720, 3000]
        )
        return (
            None
            if self.rarely(0.05)
            else (time or self.tick()) + timedelta(minutes=minutes)
        )

    def deployment(self, task_id):
        vehicle = self.chance.choice(VEHICLES)
        resolved_at = (
            None if vehicle in ("b", None) and self.rarely(0.3) else self.when(vehicle)
        )
        self.task_times.append((vehicle, resolved_at))
        return task_id, vehicle, self.around(resolved_at), resolved_at

    def pickup(self, task_id):
        vehicle = self.chance.choice(
            [v for v in VEHICLES if v not in ("roamer", "rare")]
        )
        vehicle = "rare" if task_id in ("k1", "k2") else vehicle
        created_at = None if self.rarely(0.05) else self.when(vehicle)
        self.task_times += [(vehicle, created_at)] * 3
        qr_code = self.chance.choice(CODES) if self.rarely(0.25) else f"Q{vehicle}"
        return task_id, vehicle, qr_code, created_at, self.around(created_at)

    def ride(self, ride_id):
        vehicle = self.chance.choice(VEHICLES)
        start = None if self.rarely(0.03) else self.when(vehicle)
        amount = self.chance.choice([NAN, INFINITY] if self.rarely(0.005) else AMOUNTS)
        return (
            ride_id,
            vehicle,
            start,
            self.around(start),
            *self.point(),
            *self.point(),
            amount,
        )

    def point(self):
        if self.rarely(0.08):
            return self.chance.choice(
                [(0.0, 0.0), self.chance.choices(EDGE_CASE_COORDINATES, k=2)]
            )
        return (
            52.1 + self.chance.randrange(22) / 500,
            (self.chance.randrange(22) - 11) / 500,
        )

    def incoming(self, make_row, existing_rows):
        """Generate a batch with new, duplicate and existing keys, including exact duplicates."""
        keys = range(len(existing_rows) * 9 // 10, len(existing_rows) * 13 // 10)
        rows = [make_row(f"k{self.chance.choice(keys)}") for _ in keys]
        rows += [make_row("resent") for _ in keys[::3]] + self.chance.sample(
            existing_rows + rows, 8
        )
        self.chance.shuffle(rows)
        return rows

    def staged(self, rows):
        arrival_times = {name: self.tick() for name in ("b", "a", "Ａ", "\U0001f6f4")}
        names = self.chance.choices(list(arrival_times), k=len(rows))
        staged_rows = [
            (*row, names[i], i + 2, arrival_times[names[i]])
            for i, row in enumerate(rows)
        ]
        return staged_rows + self.chance.sample(staged_rows, 6)

    def files(self, feed, rows):
        names = [
            "-0.txt",
            "/.1.csv",
            "/2 %41[x].csv",
            "/3/_4.csv",
            "/5:6.gz",
            "/7.csv",
            "_8.csv",
        ]
        lines = {
            name: ["﻿any,header"] for name in ["/0.csv", *names, "/6.csv", "/9.csv"]
        }
        for row in rows:
            lines[self.chance.choice(names)].append(self.line(row))
        for i, suffix in enumerate(MALFORMED_SUFFIXES):
            valid_line = self.line(("k", "v", *rows[i][2:]))
            lines["/6.csv"] += [
                self.line(rows[i]),
                f"{valid_line.rpartition(',')[0]},{suffix}",
            ]
        lines["/9.csv"] += ["", self.line((None, *rows[0][1:])), self.line(rows[1])]
        return [
            (feed + name, record_no, text)
            for name, records in lines.items()
            for record_no, text in enumerate(records, 1)
        ]

    def line(self, row):
        return ",".join(map(self.field, row))

    def field(self, value):
        if value is None or value in (NAN, INFINITY):
            return ""
        if isinstance(value, datetime):
            local = value.astimezone(timezone(timedelta(hours=5, minutes=30)))
            naive = str(value.replace(tzinfo=None))
            variants = [
                local.isoformat(),
                naive,
                f" {naive} UTC ",
                f"{naive}Z",
                f"{naive}-00",
            ]
            value = self.chance.choice(variants)
        text = str(value)
        needs_quotes = (
            not text or any(char in text for char in '",\n') or self.rarely(0.1)
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text
