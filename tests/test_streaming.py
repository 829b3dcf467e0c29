"""Test streaming jobs on handcrafted records. Every test stops and restarts its job, and makes Spark replay a batch."""

import gzip
import json
from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from logloom.plans.chain import run_pipeline
from logloom.settings import MaskRule, Settings
from logloom.sources.folders import Location
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.streams import read_stream
from logloom.streaming import (
    alerts,
    counts,
    error_feed,
    labelling,
    landing,
    mining,
    resends,
    sessions,
    volume,
)
from tests.awkward_tables import read_table_rows, write_table
from tests.brute_force import SequentialMiner
from tests.comparing import assert_same_rows
from tests.fake_models import RecordingModel, make_caller_without_backoff
from tests.files import files_under, json_lines_in, write_lines

MIDNIGHT = datetime(2026, 3, 20, tzinfo=UTC)


def timestamp_at(seconds):
    return MIDNIGHT + timedelta(seconds=seconds)


def make_event(seconds=0, level="INFO", **fields):
    return json.dumps(
        {
            "ts": timestamp_at(seconds).isoformat(),
            "lvl": level,
            "service": "pay",
            "event": "step 1",
            **fields,
        }
    )


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


class StreamingHarness:
    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.output = str(root / "output")
        self.waves = 0

    def run(self, start, table="stream_records"):
        stream = read_stream(self.spark, str(self.root / "input"), table)
        start(
            stream,
            output=self.output,
            progress=str(self.root / "progress"),
            interval=None,
        ).awaitTermination()

    def feed(self, start, *batches, table="stream_records"):
        for rows in batches:
            self.waves += 1
            write_table(self.root / f"input/{self.waves}.parquet", table, rows)
            self.run(start, table)
        delete_last_commit(self.root / "progress")
        self.run(start, table)
        return self.spark, self.output


@pytest.fixture
def rig(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def fail_on_call(monkeypatch, target, method_name, call_number):
    """Patch a method to raise on the given call, after the original method has run."""
    original, calls = getattr(target, method_name), []

    def failing_wrapper(*args):
        original(*args)
        calls.append(method_name)
        if len(calls) == call_number:
            raise OSError("made-up failure")

    monkeypatch.setattr(target, method_name, failing_wrapper)


def test_landing_routes_and_splits_records(rig):
    first_batch = [
        (1, timestamp_at(-1), "h", "a\r\n"),
        (2, timestamp_at(-1), "h", "no line end"),
        (3, timestamp_at(-1), "h", None),
        (4, timestamp_at(-1), "h", " \n\n"),
    ]
    second_batch = [
        (5, timestamp_at(0), "h", "x\ry\n\n"),
        (6, timestamp_at(0), "h", "😀" * 4096),
        (7, timestamp_at(0), "h", "z" * 4096 + "\n"),
    ]
    expected = [
        ("2026/03/19", "a"),
        ("2026/03/19", "no line end"),
        ("errors/oversize/2026/03/20", "z" * 4096),
    ]
    expected += [("errors/blank/2026/03/19", line) for line in ("", " ", "")]
    expected += [("2026/03/20", line) for line in ("x", "y", "", "😀" * 4096)]
    assert_same_rows(
        landing.read_landed(
            *rig.feed(landing.start_landing, first_batch, second_batch)
        ),
        expected,
    )


def test_landing_splits_files_by_size_and_recovers_from_failure_during_move(
    rig, monkeypatch
):
    records = [
        (record_id, timestamp_at(record_id), "h", f'{{"n": {record_id:4}}}')
        for record_id in range(1000)
    ] + [(-1, timestamp_at(0), "h", "text")]
    start = partial(landing.start_landing, file_bytes=3000, require_json=True)
    fail_on_call(monkeypatch, Location, "move_to", 2)
    with pytest.raises(StreamingQueryException):
        rig.feed(start, records)
    rig.run(start)

    files = [
        gzip.decompress(path.read_bytes()).decode().splitlines()
        for path in rig.root.glob("output/2026/03/20/*.gz")
    ]
    assert len(files) == 4 and all(lines == sorted(lines) for lines in files)
    expected = [("2026/03/20", row[3]) for row in records[:-1]] + [
        ("errors/invalid-json/2026/03/20", "text")
    ]
    assert_same_rows(landing.read_landed(rig.spark, rig.output), expected)


def test_arrival_volume_aggregates_window_across_batches(rig):
    batches = [(1, timestamp_at(-1), "h", "é"), (2, timestamp_at(0), "h", "ab")], [
        (3, timestamp_at(299), "h", None),
        (4, timestamp_at(9000), None, "c"),
    ]
    expected = [
        (timestamp_at(-300), "h", 1, 2, 0),
        (timestamp_at(0), "h", 2, 2, 1),
        (timestamp_at(9000), None, 1, 1, 0),
    ]
    assert_same_rows(
        volume.get_volume_table(*rig.feed(volume.start_arrival_volume, *batches))
        .read()
        .drop("arrival_date"),
        expected,
    )


def test_landing_preserves_leading_byte_order_mark_in_every_batch(rig):
    batches = [
        [
            (record_id, timestamp_at(record_id), "h", f"\ufeff{record_id}")
            for record_id in record_ids
        ]
        for record_ids in ((1, 2), (3,))
    ]
    landed_df = landing.read_landed(*rig.feed(landing.start_landing, *batches))
    assert_same_rows(
        landed_df.select("raw"), [(f"\ufeff{record_id}",) for record_id in (1, 2, 3)]
    )


def test_arrival_volume_includes_record_delivered_one_day_late(rig):
    batches = [
        [(record_id, timestamp_at(seconds), "h", "x")]
        for record_id, seconds in enumerate((0, 86_400, 1))
    ]
    table = volume.get_volume_table(*rig.feed(volume.start_arrival_volume, *batches))
    assert_same_rows(
        table.read().select("window_start", "record_count"),
        [(timestamp_at(0), 2), (timestamp_at(86_400), 1)],
    )


@pytest.mark.parametrize(
    "start",
    [
        counts.start_pattern_counts,
        counts.start_error_rates,
        volume.start_arrival_volume,
        sessions.start_request_sessions,
    ],
)
def test_bytes_written_stay_stable_across_equal_sized_batches(rig, start):
    bytes_written = []
    for batch_index in range(6):
        offset_seconds, names = 3600 * batch_index + 1800, [
            f"w{batch_index}n{i}x" for i in range(300)
        ]
        records = [
            (
                0,
                timestamp_at(offset_seconds),
                name,
                make_event(offset_seconds, event=name, service=name, request_id=name),
            )
            for name in names
        ]
        write_table(
            rig.root / f"input/{batch_index}.parquet", "stream_records", records
        )
        files_before = files_under(rig.root / "output")
        rig.run(start)
        bytes_written.append(
            sum(
                path.stat().st_size
                for path in files_under(rig.root / "output").keys()
                - files_before.keys()
            )
        )
    assert 0 < max(bytes_written) < 1.2 * min(bytes_written)


def test_live_labelling_uses_templates_mined_at_first_start(rig):
    landed_path = write_lines(
        rig.root / "raw", {"a.gz": ["", "order 7 paid", "order 8 lost"]}
    )
    start = partial(
        labelling.start_live_labelling,
        landed=landed_path,
        settings=Settings(rules=(MaskRule("D", "[0-9]"),)),
    )
    rig.feed(
        start,
        [
            (1, timestamp_at(0), "h", "order 1\npaid\n"),
            (2, timestamp_at(0), "h", None),
            (3, timestamp_at(0), "h", " _"),
        ],
    )
    write_lines(rig.root / "raw", {"b.gz": ["order 11 paid"]})
    sink = rig.feed(
        start,
        [
            (4, timestamp_at(1), "h", "order 2 sent"),
            (5, timestamp_at(1), "h", "order 11 paid"),
        ],
    )
    expected = [
        (1, "order <:D:> paid"),
        (2, None),
        (3, None),
        (4, "order <:D:> <:*:>"),
        (5, None),
    ]
    assert_same_rows(labelling.read_labelled_records(*sink), expected)


def test_late_events_are_counted_in_their_event_time_window(rig):
    first_batch = [
        (1, timestamp_at(0), "h", make_event(-1)),
        (2, timestamp_at(0), "h", make_event(0)),
        (3, timestamp_at(301), "h", "plain 7"),
        (4, timestamp_at(0), "h", "__"),
    ]
    table = counts.get_pattern_counts_table(
        *rig.feed(
            counts.start_pattern_counts,
            first_batch,
            [(5, timestamp_at(10**6), "h", make_event(-300))],
        )
    )
    expected = [
        (timestamp_at(-300), "pay", "step <:NUM:>", 2),
        (timestamp_at(0), "pay", "step <:NUM:>", 1),
        (timestamp_at(300), None, "plain <:NUM:>", 1),
    ]
    assert_same_rows(table.read().drop("event_date"), expected)


def test_late_events_can_clear_error_rate_flag(rig):
    error_records = [
        (record_id, timestamp_at(0), "h", make_event(0, "ERROR"))
        for record_id in range(3)
    ]
    assert (
        counts.read_flagged_windows(
            *rig.feed(counts.start_error_rates, error_records)
        ).count()
        == 3
    )
    non_error_records = [
        (record_id, timestamp_at(9000), "h", make_event(-1, "odd"))
        for record_id in range(3, 13)
    ]
    assert_same_rows(
        counts.read_flagged_windows(
            *rig.feed(counts.start_error_rates, non_error_records)
        ),
        [(timestamp_at(0), "pay", 3, 3, 1.0)],
    )


def test_daily_counts_rewrite_only_affected_partitions_and_recover_from_failed_merge(
    rig, monkeypatch
):
    def make_row(event_seconds, run_seconds):
        return (
            "t",
            None,
            timestamp_at(event_seconds),
            None,
            None,
            None,
            None,
            timestamp_at(run_seconds),
        )

    rig.feed(
        counts.start_daily_counts, [make_row(-5, 1), make_row(5, 1)], table="past_rows"
    )
    unaffected_files = files_under(rig.root / "output/event_date=2026-03-20")
    fail_on_call(monkeypatch, PartitionedTable, "_replace", 1)
    with pytest.raises(StreamingQueryException):
        rig.feed(counts.start_daily_counts, [make_row(-9, 2)], table="past_rows")
    rig.run(counts.start_daily_counts, "past_rows")

    expected = [
        (
            date(2026, 3, 19),
            "t",
            None,
            2,
            timestamp_at(-9),
            timestamp_at(-5),
            timestamp_at(2),
        ),
        (
            date(2026, 3, 20),
            "t",
            None,
            1,
            timestamp_at(5),
            timestamp_at(5),
            timestamp_at(1),
        ),
    ]
    assert_same_rows(
        counts.get_daily_counts_table(rig.spark, rig.output).read(), expected
    )
    assert (
        unaffected_files
        and files_under(rig.root / "output/event_date=2026-03-20") == unaffected_files
    )


def test_late_event_merges_two_sessions_across_midnight(rig):
    def make_record(record_id, request_id, seconds, level="INFO"):
        return (
            record_id,
            timestamp_at(0),
            "h",
            make_event(seconds, level, request_id=request_id),
        )

    first_batch = [
        make_record(1, "a", -400, "ERROR"),
        make_record(2, "a", 200),
        make_record(3, "a", 500.000001),
        make_record(5, "b", 4000, "ERROR"),
    ]
    sink = rig.feed(
        sessions.start_request_sessions,
        first_batch,
        [make_record(6, "a", -100), make_record(4, "b", 4000)],
    )
    expected = [
        ("a", timestamp_at(-400), timestamp_at(200), 3, 1, "recovered"),
        ("a", timestamp_at(500.000001), timestamp_at(500.000001), 1, 0, "ok"),
        ("b", timestamp_at(4000), timestamp_at(4000), 2, 1, "failed"),
    ]
    assert_same_rows(sessions.read_sessions(*sink), expected)


def test_duplicate_extends_deduplication_window(rig):
    first_batch = [
        (2, timestamp_at(0), "h", "x"),
        (1, timestamp_at(0), "h", "x"),
        (3, timestamp_at(1), "other", "x"),
        (4, timestamp_at(2), None, None),
        (5, timestamp_at(500), "h", "x"),
    ]
    second_batch = [
        (6, timestamp_at(602), None, None),
        (7, timestamp_at(1100), "h", "x"),
        (8, timestamp_at(1700.000001), "h", "x"),
    ]
    deduplicated_df = resends.read_deduplicated_records(
        *rig.feed(resends.start_dropping_resends, first_batch, second_batch)
    )
    assert_same_rows(
        deduplicated_df,
        [row for row in first_batch + second_batch if row[0] in (1, 3, 4, 8)],
    )


def test_errors_expire_based_on_latest_arrival_time_of_any_record(rig):
    first_batch = [
        (1, timestamp_at(0), "h", make_event(0, "ERROR")),
        (2, timestamp_at(1), "h", make_event(0, "error")),
    ]
    assert (
        error_feed.read_error_feed(
            *rig.feed(error_feed.start_error_feed, first_batch)
        ).count()
        == 2
    )
    sink = rig.feed(
        error_feed.start_error_feed,
        [(3, timestamp_at(6 * 3600), "h", None)],
        [(4, timestamp_at(-1), "h", make_event(0, "ERROR"))],
    )
    assert_same_rows(
        error_feed.read_error_feed(*sink),
        [(2, timestamp_at(1), timestamp_at(0), "pay", None, "step 1")],
    )


def test_unknown_pattern_is_announced_once(rig):
    start = partial(
        alerts.start_unknown_messages,
        known=rig.spark.createDataFrame([("step <:*:>",), (None,)], "template string"),
    )
    first_batch = [
        (1, timestamp_at(5), "h", make_event()),
        (2, timestamp_at(5), "h", make_event(event="new 1")),
        (3, timestamp_at(5), "h", "not an event"),
    ]
    sink = rig.feed(
        start,
        first_batch,
        [
            (4, timestamp_at(4), "h", make_event(event="new_2", service=None)),
            (5, timestamp_at(6), "h", make_event(event="other")),
        ],
    )
    assert_same_rows(
        alerts.read_announcements(*sink).select("batch", "pattern"),
        [(0, "new <:NUM:>"), (1, "other")],
    )
    assert_same_rows(
        alerts.read_unknown_messages(*sink),
        [
            ("new <:NUM:>", 2, 4, timestamp_at(4), None),
            ("other", 1, 5, timestamp_at(6), "pay"),
        ],
    )


def test_matching_events_merge_into_open_alert_across_batches_and_dates(rig):
    template_levels_df = rig.spark.createDataFrame(
        [("step <:*:>", "CRITICAL"), ("fine", "ERROR")], "template string, level string"
    )
    first_batch = [
        (2, timestamp_at(-100), "h", make_event()),
        (1, timestamp_at(-100), "h", make_event()),
        (3, timestamp_at(-50), "h", make_event(event="fine")),
    ]
    second_batch = [
        (4, timestamp_at(799.999999), "h", make_event()),
        (5, timestamp_at(800), "h", make_event()),
        (6, timestamp_at(800), "h", make_event(service=None)),
    ]
    table = alerts.get_alerts_table(
        *rig.feed(
            partial(alerts.start_critical_alerts, verdicts=template_levels_df),
            first_batch,
            second_batch,
        )
    )
    assert_same_rows(
        table.read().drop("raised_on"),
        [
            (1, "pay", timestamp_at(-100), 3),
            (5, "pay", timestamp_at(800), 1),
            (6, None, timestamp_at(800), 1),
        ],
    )


def test_online_mining_restores_state_after_restart(rig, awkward_data):
    records = sorted(
        (
            tuple(row.values())
            for row in read_table_rows(awkward_data, "stream_records")
        ),
        key=lambda row: (row[1], row[0]),
    )
    miners = {sender: SequentialMiner() for _, _, sender, _ in records}
    expected = [
        (record_id, sender, miners[sender].add(payload))
        for record_id, _, sender, payload in records
    ]
    sink = rig.feed(
        mining.start_online_mining, records[:300], records[300:301], records[301:]
    )
    assert_same_rows(mining.read_mined_records(*sink), expected)


def test_incremental_mining_reads_each_file_once(spark, tmp_path):
    def run():
        mining.start_incremental_mining(
            spark, *(str(tmp_path / name) for name in ("raw", "out", "state"))
        ).awaitTermination()
        return mining.read_catalogue(spark, str(tmp_path / "state"))

    def read_output(kind):
        return [
            line
            for folder in sorted(tmp_path.glob(f"out/*/*/*/*-{kind}"))
            for line in json_lines_in(folder)
        ]

    write_lines(tmp_path / "raw", {"2026/03/09/a.gz": ["job a done", "", "job a done"]})
    assert_same_rows(run(), [("job a done", 2), ("", 1)])
    write_lines(tmp_path / "raw", {"2026/03/10/b.gz": ["job b done", ""]})
    run()
    delete_last_commit(tmp_path / "state/progress")
    run()
    assert_same_rows(run(), [("job <:*:> done", 3), ("", 2)])
    assert read_output("template-changes") == [
        {"old_template": "job a done", "template": "job <:*:> done"}
    ]
    assert (
        len(read_output("logs"))
        == sum(line["count"] for line in read_output("template-summary"))
        == 5
    )


def test_pipeline_skips_completed_stages(spark, tmp_path):
    payloads = ["job a failed\n", "job b failed\njob c failed\n", None]
    write_table(
        tmp_path / "input/1.parquet",
        "stream_records",
        [(n, timestamp_at(n), "h", text) for n, text in enumerate(payloads)],
    )
    model = RecordingModel(tmp_path / "prompts")

    def run():
        return run_pipeline(
            read_stream(spark, str(tmp_path / "input")),
            str(tmp_path / "zones"),
            MIDNIGHT,
            make_caller_without_backoff(model),
        )

    run()
    files_before = files_under(tmp_path / "zones")
    expected = [
        ("job a failed", 1, "ERROR"),
        ("job <:*:> failed", 2, "ERROR"),
        ("", 1, "INFO"),
    ]
    assert_same_rows(run().select("template", "count", "level"), expected)
    assert files_under(tmp_path / "zones") == files_before and len(model.prompts()) == 1
