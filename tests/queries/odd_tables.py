"""Generators for small edge-case tables. All rows, including malformed lines, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from streamtally.functions.numbers import INT64_MAX, INT64_MIN
from streamtally.sources.lines import CORPUS_SCHEMA, DOCUMENT_SCHEMA, FEED_SCHEMA
from streamtally.sources.pairs import PAIR_SCHEMA
from streamtally.sources.shop import EVENT_SCHEMA, TRACKING_SCHEMA
from streamtally.sources.shop_csv import RECORDED_SCHEMA
from tests.support import write_table

_INT64_BOUNDS = [INT64_MIN, INT64_MAX]
_BEHAVIORS = ["pv", "cart", "buy", "fav", "PV", " pv", ""]
_WORDS = ["the"] * 8 + [
    "To",
    "be",
    "42",
    "a_b",
    "sleep",
    "perchance",
    "kaalla",
    "laka",
    "Größe",
]
_EDGE_CASE_LINES = [None, "", "--", " lead", "'tis", "🌸 the", "x" * 3000, "the " * 40]
_MALFORMED_LINES = [
    "",
    "user,item,category,behavior,time",
    "1,2,3,pv",
    "1,2,3,pv,99999999999",
]
_MALFORMED_LINES += [
    "\N{BYTE ORDER MARK}1,2,3,pv,4",
    "1,2,3,pv,4\r",
    "1,2,3,pv,4\r\n1,2,3,pv,5",
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Generate every input table and write it to `output_dir`."""
    rng = random.Random(seed)
    tables = {
        "user_behaviors": (_generate_events(rng, 2500), EVENT_SCHEMA),
        "behavior_csv_lines": (_generate_csv_lines(rng, 900), RECORDED_SCHEMA),
        "text_lines": (
            [(2 * n - 9, _generate_text_line(rng)) for n in range(300)],
            CORPUS_SCHEMA,
        ),
        "feed_lines": (_generate_feed(rng, 600), FEED_SCHEMA),
        "keyed_pairs": (_generate_pairs(rng, 900), PAIR_SCHEMA),
        "documents": (_generate_documents(rng, 60), DOCUMENT_SCHEMA),
        "events": (_generate_tracking_events(rng, 200), TRACKING_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        write_table(output_dir, name, rows, schema)


def _generate_events(rng: random.Random, count: int) -> list[tuple]:
    """Generate events near the Unix epoch, in coarse time steps so many hit a window boundary."""
    events, current_time = [], -108_000
    for _ in range(count):
        current_time += rng.choices([0, 10, 300, 1800, 3600], [80, 8, 9, 2, 1])[0]
        current_time += -current_time % 300 if rng.random() < 0.05 else 0
        lag = rng.choices(
            [0, 1, 2, 300, 301, 3600, 50_000, -60], [70, 5, 5, 5, 4, 6, 2, 1]
        )[0]
        if rng.random() < 0.01:
            lag = current_time + 9_999_999_999
        fields = (
            rng.choice([7, 7, INT64_MIN, 0, rng.randrange(20)]),
            rng.choice([5, 5, 5, rng.choice(_INT64_BOUNDS), *rng.sample(range(30), 3)]),
            rng.choice([1, 1, -2, 3]),
            rng.choices(_BEHAVIORS, [70, 12, 4, 5, 1, 1, 1])[0],
            current_time - lag,
        )
        event = tuple(None if rng.random() < 0.02 else field for field in fields)
        events.append(rng.choice(events) if events and rng.random() < 0.04 else event)
    if events:
        midpoint_time = next(
            event[4] for event in events[count // 2 :] if event[4] is not None
        )
        events[count // 2 : count // 2] = [(7, 5, 1, "pv", midpoint_time)] * (
            count // 2
        )
    return [(n * n - 1000, *event) for n, event in enumerate(events)]


def _generate_csv_lines(rng: random.Random, count: int) -> list[tuple]:
    lines = []
    for n, (seq, *fields) in enumerate(_generate_events(rng, count)):
        line = ",".join("" if field is None else str(field) for field in fields)
        if rng.random() < 0.02:
            line = rng.choice(_MALFORMED_LINES)
        lines.append((seq, f"file_{n // 12}.csv", line))
    return lines + lines[120:240] + lines[-12:]


def _generate_text_line(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_LINES)
    words = rng.choices([*_WORDS, f"rare{rng.randrange(200)}"], k=rng.randrange(1, 7))
    return rng.choice([" ", ", ", "-"]).join(words)


def _generate_feed(rng: random.Random, count: int) -> list[tuple]:
    lines = []
    current_time = datetime(1969, 12, 31, 23, 45, tzinfo=UTC)
    for seq in range(count):
        current_time += timedelta(
            seconds=rng.choices([0, 1, 2, 4, 9, 300], [50, 15, 15, 15, 4, 1])[0]
        )
        jitter = timedelta(
            microseconds=rng.choice([0, 0, 0, 0, -1, 999, 1000, -7_000_000])
        )
        lines.append(
            (
                seq,
                current_time + jitter,
                rng.choice([1, 1, 2, -3]),
                _generate_text_line(rng),
            )
        )
    return lines


def _generate_pairs(rng: random.Random, count: int) -> list[tuple]:
    keys = [4, 4, 4, None, 0, INT64_MAX, INT64_MIN]
    values = [None, 0, 1, 1, -3, 10, 2**53 + 1, INT64_MAX, INT64_MIN]
    return [
        (3 * n - 50, rng.choice([*keys, rng.randrange(60)]), rng.choice(values))
        for n in range(count)
    ]


def _generate_documents(rng: random.Random, count: int) -> list[tuple]:
    return [
        (n, _generate_text_line(rng), rng.choice(["en", "EN", None]))
        for n in range(count)
    ]


def _generate_tracking_events(rng: random.Random, count: int) -> list[tuple]:
    props = [
        '{"k": 1}',
        '{"k": 2}',
        '{"k": -3}',
        '{"k": 4}',
        '{"k": "4"}',
        '{"k": 4.5}',
        "{",
        None,
    ]
    times = [
        None,
        *(datetime(1969, 12, 31, 22) + timedelta(minutes=30 * n) for n in range(8)),
    ]
    return [
        (
            rng.choice(times),
            rng.choice(["view", "view", "click", None]),
            rng.choice(props),
        )
        for _ in range(count)
    ]
