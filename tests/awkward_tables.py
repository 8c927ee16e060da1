"""Small synthetic input tables covering ties, boundary values, nulls and skewed keys."""

from __future__ import annotations

import datetime as dt
import json
import math
from random import Random

from fleetmart.vocabulary import RESOLVED
from tests.support import at, day

HOSTS = [f"H{number:05}" for number in range(1, 14)]
EDGE_CASE_HOSTS = ["h00001", "H00002 ", "", "x", "🧦7é", "～", None]
SKEWED_HOSTS = [HOSTS[0]] * 10 + HOSTS + EDGE_CASE_HOSTS
DATACENTERS = ["north", "north", "north ", "南区", "", None]
BIZ_LINES = ["pay", 'data "lab"', None]
METRICS = [
    "cpu_pct",
    "cpu_pct",
    "mem_pct",
    "disk_pct",
    "net_in_kbps",
    "CPU_PCT",
    "",
    None,
]
VALUES = [
    0.0,
    -0.0,
    1.005,
    2.675,
    -2.375,
    9.999,
    79.995,
    80.0,
    95.5,
    100.0,
    100.004,
    9999.99,
    None,
]

# MONTH_END is a month boundary in local time; SKIPPED_HOUR falls in New York's DST gap.
MONTH_END = at("2026-01-31 16:00")
SKIPPED_HOUR = at("2026-03-08 02:30")
EDGE_CASE_TIMES = [
    at("1988-07-01 15:30"),
    at("1969-12-31 15:59:59.5"),
    at("1969-12-31 23:59:50"),
    None,
]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    return {
        "zabbix_export": _with_duplicates(rng, _generate_samples(rng)),
        "nginx_access": _with_duplicates(rng, _generate_requests(rng)),
        "alert_tickets": _with_duplicates(rng, _generate_tickets(rng)),
        "host_meta": _with_duplicates(rng, _generate_host_rows(rng, 22)),
        "host_snapshots": _generate_snapshots(rng),
        "metric_units": [
            ("net_in_kbps", 0.001, "mbps"),
            ("cpu_pct", 1.0, "pct"),
            ("", 0.0, ""),
        ],
        "feed_lines": _generate_feed_lines(),
        "log_export": _generate_log_lines(rng),
        "timeseries_export": _with_duplicates(rng, _generate_timeseries_blocks(rng)),
        "monitor_history": _with_duplicates(rng, _generate_monitor_history(rng)),
        "monitor_items": [
            (1, HOSTS[0], "cpu_pct"),
            (2, " ", "mem_pct"),
            (9, HOSTS[1], "uptime_s"),
        ],
        "ticket_changes": _with_duplicates(rng, _generate_changes(rng)),
    }


def non_finite_samples() -> list[tuple]:
    values = [math.nan, math.nan, math.inf, -math.inf, 1e12]
    metrics = ["cpu_pct", "mem_pct", "disk_pct", "only_here"]
    return [
        (HOSTS[0], metric, MONTH_END, value) for metric in metrics for value in values
    ]


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_time(
    rng: Random, step_seconds: int = 600, steps: int = 40
) -> dt.datetime | None:
    """Return a timestamp within a microsecond of a coarse grid, so boundaries are often hit exactly."""
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_TIMES)
    offset = dt.timedelta(
        seconds=step_seconds * rng.randint(-steps, steps),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
    )
    return rng.choice([MONTH_END, MONTH_END, SKIPPED_HOUR]) + offset


def _generate_samples(rng: Random) -> list[tuple]:
    rows = [
        (
            rng.choice(SKEWED_HOSTS),
            rng.choice(METRICS),
            _random_time(rng),
            rng.choice(VALUES),
        )
        for _ in range(900)
    ]
    for hour in range(-110, 110):
        timestamp = MONTH_END + dt.timedelta(hours=hour, minutes=7)
        if hour % 50 > 8:
            load = rng.choice([20.0, 22.5, 25.0, 21.0, 99.0]) if hour % 24 > 4 else 80.0
            rows += [
                (HOSTS[1], "cpu_pct", timestamp, load),
                (HOSTS[1], "mem_pct", timestamp, load / 2 + rng.random()),
                (HOSTS[1], "disk_pct", timestamp, 50 + hour / 10),
                (
                    "idle",
                    "cpu_pct",
                    timestamp,
                    50.0 if hour == 20 else rng.uniform(0, 9.9),
                ),
                ("idle", "disk_pct", timestamp, 0.1),
                ("nearly idle", "cpu_pct", timestamp, 10.0),
                ("nearly idle", "disk_pct", timestamp, 50 - hour / 10),
            ]
    return rows + [
        (host, "cpu_pct", at("2025-06-01 00:00"), 50.0)
        for host in HOSTS + EDGE_CASE_HOSTS
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    client_ips = ["10.0.0.1"] * 4 + ["10.0.0.2", "10.0.0.2 ", "2001:db8::1", "", None]
    urls = ["/api/a"] * 5 + [
        "/api/7/31?x=1",
        "/api/v2/8#9",
        "/api/",
        "/api/12/",
        '/api/门店,"\\',
    ]
    urls += ["/api/7\n", "/api", "/API/a", " /api/a", "", None]
    sizes = [
        "512",
        " 512 ",
        "\t5",
        "12.7",
        "-2.5",
        "1e3",
        "+64",
        ".5",
        "5.",
        "-",
        "7kB",
        "",
        None,
    ]
    sizes += ["4,096", "NaN", "1d", "0x10", "99999999999999999999", "1e-9"]
    statuses = [200, 200, 404, 499, 500, 600, 0, None]
    return [
        (
            rng.choice(client_ips),
            _random_time(rng, rng.choice([20, 300, 1800])),
            rng.choice(["GET", "get", None]),
            *map(rng.choice, (urls, sizes, statuses)),
        )
        for _ in range(700)
    ]


def _generate_ticket(rng: Random, ticket_id: str | None) -> tuple:
    return (
        ticket_id,
        _random_time(rng),
        rng.choice(SKEWED_HOSTS),
        rng.choice(["load", "load", "disk", None]),
        rng.choice(["P0", "P1", "P1", "P2", "P3", "p1", "P0 ", None]),
        rng.choice([RESOLVED, RESOLVED, "跟进中", None]),
        rng.choice([1, 10, 10, 20, 30, 480, 1440, 4000, 525_601, 0, -5, None]),
    )


def _generate_tickets(rng: Random) -> list[tuple]:
    return [
        _generate_ticket(rng, rng.choice([f"T{n}"] * 9 + ["T1", "", None]))
        for n in range(350)
    ]


def _generate_changes(rng: Random) -> list[tuple]:
    changes = []
    for change_id in range(-5, 200):
        operation = rng.choice("IUUUDd")
        ticket_id = f"T{rng.randint(320, 380)}"
        row = (
            (ticket_id, *[None] * 6)
            if operation == "D"
            else _generate_ticket(rng, ticket_id)
        )
        changes.append((change_id, operation, MONTH_END, *row))
    return changes


def _generate_host_rows(rng: Random, count: int) -> list[tuple]:
    names = [f"box-{number}" for number in range(900)] + ["", " ", None] * 20
    addresses = [f"10.1.0.{number}" for number in range(900)] + ["", None] * 20
    column_values = (SKEWED_HOSTS[8:], names, DATACENTERS, BIZ_LINES, addresses)
    return [tuple(map(rng.choice, column_values)) for _ in range(count)] + [
        ("idle", " Rebuilt", "north", "pay", "10.0.0.1"),
        ("idle 2", "rebuilt ", "north", None, "10.0.0.2"),
        ("idle 3", "É", None, None, "10.0.0.2"),
        ("apart", "é", None, None, "rebuilt"),
    ]


def _generate_snapshots(rng: Random) -> list[tuple]:
    dates = map(
        day, ["2026-01-20", "2026-01-25", "2026-02-01", "2026-02-02", "2026-03-09"]
    )
    date_only_row = (day("2026-02-10"), None, None, None, None, None)
    return [(date, *row) for date in dates for row in _generate_host_rows(rng, 12)] + [
        date_only_row
    ]


def _generate_feed_lines() -> list[tuple]:
    lines_by_feed = {
        "zabbix_export": [
            "H00001,cpu_pct,2026-01-31 16:00:00,1.005",
            '"H0,""1""",cpu_pct,2026-05-01 00:00:00.1234567,-3',
            ',"",,7',
            ",,,",
            "H00001,cpu_pct,2026-02-30 00:00:00,x",
            "H00001,cpu_pct,2026-01-31 24:00:00,1",
            "H00001,cpu_pct,2026-01-31T16:00:00Z,1",
            "H00001,cpu_pct,2026-01-31 16:00:00,1e3",
            'H0"1,cpu_pct,2026-01-31 16:00:00,1',
            "",
        ],
        "nginx_access": [
            "10.0.0.1,2026-03-08T02:30:00Z,GET,/a\\,7kB,200",
            "10.0.0.1,2026-03-08T02:30:00,GET,/a,1,200",
            "10.0.0.1,2026-03-08T02:30:00Z,GET,/a,1,9223372036854775808",
        ],
        "alert_tickets": [
            "T1,,H1,load,P0,,-9223372036854775808",
            "T1,,H1,load,P0,,1.0",
        ],
        "host_meta": ["H1,a,b,c,d", 'H1,"a" ,b,c,d', 'H1,"a,b,c,d'],
        "unheard_of": ["a,b,c,d"],
    }
    lines = [
        (feed, f"{feed}.csv", line_number, line)
        for feed, body in lines_by_feed.items()
        for line_number, line in enumerate(["header", *body], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_log_lines(rng: Random) -> list[tuple]:
    timestamps = [
        "2026-03-08T02:30:00",
        "2026-03-08T02:30:00.1234567Z",
        "2026-01-01T00:10:00-05:30",
    ]
    timestamps += [
        "2026-02-30T10:00:00Z",
        "2026-01-01 00:00:00",
        "2026-01-01",
        17,
        None,
    ]
    documents = [
        {
            "@timestamp": rng.choice(timestamps),
            "source": rng.choice(
                [{"ip": "10.0.0.1"}, {"IP": "10.0.0.1"}, "text", [1], None]
            ),
            "url": {"original": rng.choice(["/api/门店", '/a?q="x":1.50,', ""])},
            "http": {
                "response": {
                    "status_code": rng.choice(
                        [200, -1, "503", "-1", "-", 200.5, 2**63, None]
                    ),
                    "bytes": rng.choice([512, "512", "-", 12.5, None]),
                }
            },
        }
        for _ in range(60)
    ]
    malformed_lines = [
        "",
        "null",
        "[]",
        "[{}]",
        "{}{}",
        "{} x",
        "{}]",
        '{"a":',
        "{'a':1}",
        " {} ",
    ]
    return list(enumerate([*map(json.dumps, documents), *malformed_lines]))


def _generate_timeseries_blocks(rng: Random) -> list[tuple]:
    labels = [
        ("__name__", "net_in_bytes_total"),
        ("__name__", "cpu_pct"),
        ("host_id", HOSTS[0]),
    ]
    labels += [("host_id", None), ("device", "nic0"), (None, "x")]
    values = [0.0, 5.0, 50.005, 80.0, 900.0, 1e15, math.nan, math.inf, None]

    def generate_sample() -> dict | None:
        timestamp = _random_time(rng)
        epoch_ms = timestamp and (timestamp - at("1970-01-01")) // dt.timedelta(
            milliseconds=1
        )
        return (
            {"ts_ms": epoch_ms, "value": rng.choice(values)}
            if rng.random() > 0.05
            else None
        )

    return [
        (
            block_id,
            [None]
            + [{"name": name, "value": value} for name, value in rng.sample(labels, 4)],
            [generate_sample() for _ in range(rng.choice([0, 1, 25]))],
        )
        for block_id in range(80)
    ]


def _generate_monitor_history(rng: Random) -> list[tuple]:
    month_end = int((MONTH_END - at("1970-01-01")).total_seconds())
    column_values = (
        [1, 1, 2, 3],
        [month_end - 1, month_end, -1],
        [0, 999, 999_999_999, -1],
        [-1.0, 7.5],
    )
    return [tuple(map(rng.choice, column_values)) for _ in range(60)]
