"""Small edge-case tables with many nulls, duplicates, ties, boundary values and malformed strings.

All log lines, addresses and model responses are synthetic, and many are intentionally corrupted.
"""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.sources.tables import SCHEMAS

SERVICES = ["pay", "pay", "Pay", "cart", "", "é", None]
TEXTS = [
    "",
    " ",
    "\t",
    "___",
    " 　",
    "null",
    "[]",
    "{}",
    "{",
    '{"a": 1} trailing',
    '{"a": 1}{"b": 2}',
    '{"a": 1}, "b": 2',
    ' \t{"ts": "2026-03-09T10:00:00Z", "lvl": "info"',
    "literal <:*:> and <:NUM:> in the text",
    "<:*:> <:*:> <:*:>",
    'executed cmd "sleep 5" then executed cmd "" and "x"',
    "sum abcdef 123abc fedcba  ok 0x1F AB12 CD34 EF56 0A0B",
    "-10.0.0.1 aa:bb:cc:dd-5 1.2.3.10:20:30:40",
    "try_3 by u-42 😀 ￮",
    "job alpha done on east",
    "job beta done on west",
    "job queue is now full",
    "disk FATAL on shard 7",
    "x" * 4096,
    "😀" * 4097,
]
TEMPLATES = [
    "",
    " ",
    "<:*:>",
    "<:*:> <:*:> <:*:>",
    "a  b c",
    "a b c d",
    "a b c e",
    "a b f e",
    "d c b a",
    "a b c d e",
    "a <:*:> c d",
    "a <:*:> c <:*:>",
    "<:*:> b <:*:> d",
    "job <:*:> done on <:*:>",
    "job alpha done on <:*:>",
    "try <:NUM:> by <:*:> <:*:> <:*:>",
    "literal <:*:> and <:NUM:> in the text",
    "disk FATAL on shard <:NUM:>",
    "Slow\nand failing",
    'quote " and \\ backslash',
    "😀",
    "￮",
]
_TIMES = [
    "2026-02-30T25:00:00.000Z",
    "2026-03-09",
    "2026-03-09T10:00:00",
    "",
    "unset",
    None,
    17,
]
_STACKS = [
    "",
    "at top.Frame(A.java:12)",
    "Oops",
    " Bad: a:b\n\t at x.y(Z:10)\n  at q1\nat",
    "\nat only",
    ":\r\n\tat r2\r",
    5,
]
_GAPS = [
    0,
    0,
    1e-6,
    1,
    59,
    299.999999,
    300,
    300.000001,
    600,
    600.000001,
    899.999999,
    900,
]
_MIDNIGHT = datetime(2026, 3, 9, tzinfo=UTC)


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(directory: Path, tables: dict[str, list[tuple]]) -> str:
    for name in SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    pick = rng.choice
    file_paths = [
        "2026/03/09/a.gz",
        "2026/03/09/b +%é.gz",
        "errors/late/2026/03/10/c.gz",
        "2026/13/45/d.gz",
        "loose.gz",
    ]
    template_ids = [None, *"abcdefg", "😀", "￮"]
    return {
        "raw_lines": [
            (index * 3 - 50, pick(file_paths), pick(["h1", "h2", "", None]), line)
            for index, line in enumerate(_generate_log_lines(rng, 500))
        ],
        "stream_records": _generate_stream_records(rng),
        "past_rows": _generate_history_rows(rng, template_ids),
        "summary_lines": [_generate_summary_line(rng) for _ in range(160)],
        "template_snapshot": [
            (90 - 4 * index, text, index)
            for index, text in enumerate(2 * TEMPLATES)
            if _is_whitespace_normalized(text)
        ],
        "model_calls": [_generate_model_call(rng, call_id) for call_id in range(300)],
        "past_analyses": [
            (
                pick([None, *TEMPLATES[::2], TEMPLATES[17]]),
                _MIDNIGHT - timedelta(days=pick([1, 2])),
                "name",
                pick(["INFO", "WARNING", "ERROR", "CRITICAL", "critical", None]),
                pick([None, -1, 0, 2**40]),
                pick([None, "", "😀", "￮"]),
                None,
                None,
            )
            for _ in range(120)
        ],
        "triage_labels": [
            (
                pick(template_ids),
                date(2026, 3, pick([1, 4, 7])),
                pick(["IMPORTANT", "SUSPICIOUS", "NOISE", "NOISE", "noise", None]),
            )
            for _ in range(50)
        ],
        "stored_objects": [
            (
                f"2026/03/01/run{run}{suffix}",
                store,
                pick([0, 7]),
                _MIDNIGHT + timedelta(days=12 - age_days, seconds=pick([-1, 0])),
            )
            for run, age_days in enumerate([-3, 29, 30, 89, 90, 364, 365, 400])
            for store in ("raw", "processed", "enriched")
            for suffix in (
                "-logs/_SUCCESS",
                "-logs/p",
                "-logs/deep/p",
                "-template-summary/_SUCCESS",
                "-LOGS/p",
                "-logs",
            )
            if rng.random() < 0.6
        ],
        "mask_rules": [
            (5, "<:N:>", "N"),
            (3, "[0-9]+", "N"),
            (-1, "(x|😀)+", "$1\\"),
            (9, "j(o|a)b", ""),
        ],
    }


def _is_whitespace_normalized(text: str) -> bool:
    return text == " ".join(text.split())


def _generate_timestamps(rng: Random, count: int, start: datetime) -> list[datetime]:
    timestamps = [start]
    while len(timestamps) < count:
        timestamps.append(timestamps[-1] + timedelta(seconds=rng.choice(_GAPS)))
    return timestamps


def _generate_log_lines(rng: Random, count: int) -> list[str]:
    pick, lines = rng.choice, []
    timestamps = _generate_timestamps(rng, 30, _MIDNIGHT - timedelta(hours=1))
    for _ in range(count):
        fields = {
            "ts": pick(_TIMES) if rng.random() < 0.1 else pick(timestamps).isoformat(),
            "lvl": pick(["ERROR", "ERROR", "error", "Info", "WARNING", "", 3]),
            "service": pick([*SERVICES, 7]),
            "event": pick(
                ["a", "b", "c", "", 1, "disk FATAL on shard 3", pick(TEXTS[:-2])]
            ),
            "request_id": pick(["hot", "hot", "", 4, f"r-{rng.randrange(30)}"]),
            "user_id": pick([None, None, None, "u1", "u2", ""]),
            "error": pick(
                [
                    None,
                    "",
                    "plain 12",
                    {"type": pick("AB"), "message": pick(["", "code 7"])},
                    {"type": 1},
                    [],
                ]
            ),
            "stack": pick(_STACKS),
            "target_service": pick(SERVICES),
            "metric": pick(["cpu", "", None]),
            "value": pick([1, 2, 2.5, "9", True]),
            "threshold": pick([1, 2.0, None]),
            "latency_ms": pick([rng.randrange(50), 0.5, "12", None]),
            "odd.key 'x'": pick([None, [1], {}]),
        }
        event = json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.9},
            ensure_ascii=pick([True, False]),
        )
        event_with_escaped_keys = event.replace('"stack"', '"\\u0073tack"').replace(
            '"request_id"', '"request\\u005fid"'
        )
        lines.append(
            pick(
                [
                    event,
                    event,
                    event,
                    event,
                    f"  {event}\t",
                    event_with_escaped_keys,
                    event[:-9],
                    pick(TEXTS),
                    pick(lines or TEXTS),
                ]
            )
        )
    return lines + TEXTS


def _generate_stream_records(rng: Random) -> list[tuple]:
    pick = rng.choice
    payloads = [
        line + pick(["\n", "\n", "\r\n", ""]) for line in _generate_log_lines(rng, 150)
    ]
    payloads += [
        None,
        None,
        "\n",
        "\r\n \n",
        "a\rb\n\nc\r\n\r\n",
        "a\n\r",
        "tick\n",
        "tick\n",
        "tick\n",
        "tick\n",
    ] * 4
    arrival_times = _generate_timestamps(rng, 110, _MIDNIGHT - timedelta(hours=1))
    return [
        (record_id, pick(arrival_times), pick(["h1", "h1", "h2", None]), pick(payloads))
        for record_id in rng.sample(range(-500, 500), 700)
    ]


def _generate_history_rows(rng: Random, template_ids: list[str | None]) -> list[tuple]:
    pick = rng.choice
    start_times = [
        _MIDNIGHT - timedelta(days=days, minutes=30)
        for days in (0, 1, 2, 3, 4, 5, 7, 8, 16, 21)
    ]
    timestamps = [
        ts for start in start_times for ts in _generate_timestamps(rng, 12, start)
    ]
    timestamps += [
        None,
        _MIDNIGHT,
        _MIDNIGHT - timedelta(days=7),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    values = [
        None,
        "",
        "1",
        "+1",
        "01",
        "2",
        "2",
        "3",
        "-4",
        "5\n",
        "900",
        "1" * 16,
        "9" * 19,
        "١",
        "😀",
        "￮",
    ]
    messages = [
        None,
        "",
        " padded ",
        'a,"b"\\',
        "\\",
        '""',
        "line\nbreak",
        "cr\rlf\r\n",
        "\r",
        "\\N",
        "#é😀",
        "﻿x",
    ]
    rows = []
    for template_id in template_ids:
        template_timestamps = rng.sample(timestamps, pick([2, 10, 60]))
        for _ in range(pick([4, 60, 200])):
            parameters = pick(
                [None, [], [pick(values), pick(["1", "2", "2", "2", "3"] * 3 + ["77"])]]
            )
            run_at = _MIDNIGHT + timedelta(hours=pick([-46, -22, 2]))
            level = pick(["ERROR", "ERROR", "ERROR", "INFO", "error", None])
            rows.append(
                (
                    template_id,
                    pick([None, *TEMPLATES]),
                    pick(template_timestamps),
                    pick(SERVICES),
                    level,
                    pick(messages),
                    parameters,
                    run_at,
                )
            )
    cloned_rows = [("twin", *row[1:]) for row in rows if row[0] in ("a", "b")]
    return rows + rows[::9] + cloned_rows


def _generate_summary_line(rng: Random) -> tuple[str, str]:
    pick = rng.choice
    run_prefix = pick(["2026/03/01/r1", "2026/03/02/r2", "2026/03/03/r3"])
    suffix = pick(
        [
            "-template-summary/p0.json",
            "-template-summary-x-template-summary.json",
            "-logs/p0.json",
            "-Template-Summary/p",
        ]
    )
    fields = {
        "template": pick([*TEMPLATES, None, 5]),
        "count": pick([0, 1, 1, 7, 3_000_000_000, 2**70, 1.0, "4", None]),
    }
    line = json.dumps(
        {key: value for key, value in fields.items() if rng.random() < 0.95}
    )
    return run_prefix + suffix, pick(
        [
            line,
            line,
            line,
            line,
            line,
            f" {line} ",
            line[:-1],
            f"[{line}]",
            f"{line} x",
            "",
        ]
    )


def _generate_model_call(rng: Random, call_id: int) -> tuple:
    pick = rng.choice
    task = pick(["analysis", "analysis", "patterns", "actions", "other"])
    templates = ["a", "A", "a ", "", None]
    counts = [None, 1, 2]
    request_items = [
        {"template": pick(templates), "count": pick(counts)}
        for _ in range(rng.randrange(5))
    ]

    def generate_response_item() -> object:
        list_values = [None, [], ["a", 1, None, "z", "z"], "a"]
        fields = {
            "template": pick([*templates, 3]),
            "level": pick(["INFO", "CRITICAL", "info", None]),
            "count": pick([*counts, 1.0, "1"]),
            "priority": pick([1, 2**40, "high"]),
            **{
                name: pick(["text", "", 4, ["x"]])
                for name in ("patternName", "name", "impact", "successCriteria")
            },
            **{
                name: pick(list_values)
                for name in ("examples", "questions", "resources", "longTermFixes")
            },
        }
        return pick([fields, fields, fields, fields, {}, None, "text", [fields]])

    response_items = [generate_response_item() for _ in range(rng.randrange(4))]
    well_formed = json.dumps(
        {task: response_items} if task in ("patterns", "actions") else response_items
    )
    malformed_responses = [
        well_formed[:-1],
        f"Sure! {well_formed}",
        f"{well_formed} Done.",
        f"{well_formed},{well_formed}",
        "",
        "null",
        '"[]"',
        "{}",
        json.dumps({task: 1}),
    ]
    response = pick(
        [well_formed, well_formed, f"\n {well_formed}\n", pick(malformed_responses)]
    )
    body = json.dumps(
        {
            "content": [{"text": response}],
            "usage": {"input_tokens": pick([5, "5", 1.5]), "output_tokens": 2},
        }
    )
    body = pick(
        [body] * 12
        + [
            None,
            body[:-1],
            '{"content": []}',
            '{"content": [{"text": 1}]}',
            '{"content": {"text": "[]"}}',
        ]
    )
    batch_id = rng.randrange(70)
    error = (
        "x ThrottlingException"
        if batch_id < 12
        else pick([None] * 8 + ["", "throttlingexception", "ThrottlingException"])
    )
    return (
        call_id,
        batch_id,
        task,
        _MIDNIGHT - timedelta(seconds=pick([0, 1])),
        request_items,
        error,
        body,
    )
