"""Generate small graph tables of edge-case rows. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_IDS = [
    "007",
    "7",
    "10",
    "9",
    "1e3",
    "NULL",
    " padded",
    "padded ",
    "padded",
    "Padded",
    " ",
    "a,b",
    'the "quoted" one',
    '"',
    "back\\slash",
    "#hash",
    "two\nlines",
    "two\r\nlines",
    "caf\u00e9",
    "cafe\u0301",
    "\uff55wide",
    "\U0001f33f",
    "src",
    "long-" + "x" * 2_000,
]

INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2025",
    "2025-3-4",
    "2025-02-30 10:15:00",
    "2025-03-04 24:00:00",
    "2025-03-04 10:00:60",
    "2025-03-04 10:00",
    "2025-03-04Z",
    "2025-03-04 10:00:00.",
    "2025-03-04 10:00:00 UTC",
    "2025-03-04 10:00:00+05:61",
    "2025-03-04 10:00:00\n",
    "\t2025-03-04",
    "0000-01-01 00:00:00",
    "1741948200000",
]

HUB = "hub"

_TEXT = pa.string()
_NUMBER = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_COLUMNS = {
    "graph_edges": {"src": _TEXT, "dst": _TEXT, "timestamp": _TEXT},
    "graph_nodes": {"node_id": _TEXT, "type": _TEXT, "region": _TEXT},
    "edge_lines": {"file_name": _TEXT, "line_no": _NUMBER, "line": _TEXT},
    "edge_feed": {
        "event_id": _NUMBER,
        "src": _TEXT,
        "dst": _TEXT,
        "timestamp": _TIME,
        "received_at": _TIME,
    },
    "node_changes": {
        "change_id": _NUMBER,
        "node_id": _TEXT,
        "op": _TEXT,
        "type": _TEXT,
        "region": _TEXT,
        "changed_at": _TIME,
    },
    "node_labels": {"node_id": _TEXT, "is_spam": pa.bool_(), "reviewed_at": _TIME},
    "pair_requests": {"request_id": _NUMBER, "node_a": _TEXT, "node_b": _TEXT},
    "watchlists": {"list_name": _TEXT, "node_id": _TEXT, "weight": pa.float64()},
}
_NODE_IDS = [*EDGE_CASE_IDS, *[f"n{i}" for i in range(80 - len(EDGE_CASE_IDS))]]
_COMMUNITIES = [_NODE_IDS[start::10] for start in range(10)]
_INVALID_EDGES = [
    (None, "n1"),
    ("n1", None),
    ("", "n2"),
    ("n2", ""),
    (None, None),
    ("", ""),
    ("n3", "n3"),
    ("loop", "loop"),
]
_REGIONS = ["north", "north", "North", "south", "unknown", "", None]
_FEED_START = datetime(2025, 3, 14, tzinfo=timezone.utc)
_WATCHLISTS = [
    *[
        ("mixed", node, weight)
        for node, weight in [("007", 1.0), ("007", 1.0), ("007", 0.5), (" ", 3.0)]
    ],
    *[
        ("mixed", f"n{n}", weight)
        for n, weight in enumerate([0.0, -1.0, None, float("nan"), float("inf")])
    ],
    ("mixed", None, 1.0),
    ("", HUB, 2.0),
    ("chain", "chain2", 1e-300),
    ("nobody", "stranger", 1.0),
    (None, "n9", 1.0),
]


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write each graph table to the folder as Parquet. Tables with no rows supplied are written empty."""
    for name, columns in _COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all tables with skewed data: a third of the edges come from one hub, many to the same destination."""
    rng = random.Random(seed)
    node_ids = [*_NODE_IDS, HUB, "stranger", "", None]
    requests = [(rng.choice(node_ids), rng.choice(node_ids)) for _ in range(150)]
    requests += [(HUB, node) for node in node_ids] + [("n1", "n2"), ("n2", "n1")] * 40
    spam_labels = [True, False, False, None]
    review_times = [datetime(2025, 4, day, tzinfo=timezone.utc) for day in (3, 4, 5)]
    return write_tables(
        folder,
        graph_edges=_generate_edge_rows(rng),
        graph_nodes=[
            (node, *_random_type_and_region(rng))
            for node in rng.choices(node_ids, k=200)
        ],
        edge_lines=_generate_csv_lines(),
        edge_feed=_generate_feed_events(rng),
        node_changes=_generate_node_changes(rng, node_ids[-30:]),
        node_labels=[
            (node, rng.choice(spam_labels), rng.choice(review_times))
            for node in node_ids[:-1]
        ],
        pair_requests=[(request_id, *pair) for request_id, pair in enumerate(requests)],
        watchlists=_WATCHLISTS,
    )


def _random_type_and_region(rng: random.Random) -> tuple[str | None, str | None]:
    return rng.choice(["shop", "", None]), rng.choice(_REGIONS)


def _generate_node_changes(rng: random.Random, nodes: list[str | None]) -> list[tuple]:
    changes = []
    for change_id in range(90):
        op = rng.choice(["upsert", "upsert", "delete", "touch", "UPSERT"])
        changed_at = _FEED_START + timedelta(seconds=rng.randrange(4))
        changes.append(
            (
                change_id,
                rng.choice(nodes),
                op,
                *_random_type_and_region(rng),
                changed_at,
            )
        )
    return changes + changes[::4]


def _generate_feed_events(rng: random.Random) -> list[tuple]:
    """Generate events at coarse time steps to produce timestamp ties and hit every interval boundary exactly."""
    delays = [
        timedelta(minutes=minutes)
        for minutes in (0, 0, 0, 10, 10, 300, 1_440, 1_440, 5_000, -60)
    ]
    jitter = [timedelta(microseconds=micros) for micros in (0, 0, 0, 0, 1, 999_999)]
    hot_pairs = [(HUB, "n1"), ("n1", HUB), (HUB, "n2")]
    events = []
    for event_id in rng.sample(range(10_000), 900):
        random_pair = rng.sample([*_NODE_IDS[:30], "new1", "new2", HUB], 2)
        pair = rng.choices(
            [rng.choice(hot_pairs), random_pair, rng.choice(_INVALID_EDGES)], [12, 7, 1]
        )[0]
        event_time = _FEED_START + timedelta(
            hours=9 * rng.randrange(12), minutes=10 * rng.randrange(16)
        )
        received_at = event_time + rng.choice(delays) + rng.choice(jitter)
        events.append(
            (
                event_id,
                *pair,
                None if rng.random() < 0.03 else event_time + rng.choice(jitter),
                received_at,
            )
        )
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    events += [
        (-1, "n2", "n1", epoch - timedelta(minutes=5), epoch),
        (-2, "n1", "n2", epoch, epoch),
    ]
    return events + events[::7] + events[:1] * 40


def _generate_edge_rows(rng: random.Random) -> list[tuple]:
    pairs = [
        tuple(rng.sample(community, 2)) for community in _COMMUNITIES for _ in range(45)
    ]
    pairs += [tuple(rng.sample(_NODE_IDS, 2)) for _ in range(15)]
    pairs += combinations([f"clique{i}" for i in range(6)], 2)
    pairs += pairwise(["n5", *[f"chain{i}" for i in range(5)]])
    pairs += pairwise(["n6", "trap0", "trap1", "trap2", "trap0"])
    pairs += [
        (f"ring{i}", target)
        for i in range(7)
        for target in _COMMUNITIES[0][: 5 + i // 4]
    ]
    pairs += [(HUB, rng.choice(_NODE_IDS[:45])) for _ in range(170)] + [
        (HUB, "n1")
    ] * 130
    pairs += [(node, HUB) for node in _NODE_IDS[::6]] + [
        ("island0", "island1"),
        *_INVALID_EDGES,
    ]
    rows = [(*pair, _random_timestamp_string(rng)) for pair in pairs]
    rows += [(node, "n7", "2025-03-14 12:00:00") for node in _NODE_IDS[40:]]
    rows += [("n8", "undated", text) for text in [None, *INVALID_TIMESTAMPS]]
    rows += [
        ("n8", "n9", "1970-01-01 00:00:00"),
        ("n9", "n10", "1969-12-31T23:59:59.5Z"),
        ("src", "dst", "timestamp"),
    ]
    rows += rows[::9]
    rng.shuffle(rows)
    return rows


def _random_timestamp_string(rng: random.Random) -> str | None:
    day = f"2025-03-{rng.choice([3, 4, 5, 6, 9, 10, 14]):02d}"
    hour = f"{rng.choice([0, 2, 12, 23]):02d}"
    variants = [
        f"{day} {hour}:30:00",
        f" {day}T{hour}:30:00.1234567Z ",
        f"{day}T{hour}:00:00+05:30",
        day,
        None,
    ]
    return rng.choices(variants, [12, 2, 2, 2, 1])[0]


def _generate_csv_lines() -> list[tuple]:
    body = [
        "a,b,2025-03-03",
        "a,b,2025-03-03",
        "007,7, 2025-03-03T10:00:00.1234567-08:00 ,surplus",
        '"x,y","say ""hi""",2025-02-30',
        '" a","a ","2025-03-03 01:02:03"',
        '"""",b,',
        "a,b",
        "a",
        "a,a,a",
        'a,"a",a',
        '"",b,2025-03-03',
        ",,",
        " ",
        "",
        None,
        '"open,b,2025-03-03',
        'in"side,b,2025-03-03',
        '"a"x,b,2025-03-03',
        'a,b,2025-03-03,"open',
        '"' + 'long""' * 5_000 + '",b,c' + ",more" * 5_000,
    ]
    headers = [
        "src,dst,timestamp",
        "timestamp,dst,src",
        "src,dst",
        '"src","dst","timestamp"',
        "src,src,dst",
        "from,to,timestamp",
        "src, dst",
        'src,dst,"open',
        None,
    ]
    files = {
        f"file{index}.csv": [header, *body, header]
        for index, header in enumerate(headers)
    }
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        *rows,
        ("only_header.csv", 1, "src,dst"),
        ("no_first_line.csv", 2, "src,dst"),
    ]
