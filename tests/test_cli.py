from datetime import UTC, datetime

import pytest

from logloom.cli import main
from logloom.streaming.counts import get_pattern_counts_table
from tests.awkward_tables import read_table_rows, write_table
from tests.files import json_lines_in, write_lines

RUN = "2026/03/19/2026-03-19T02-00-00"
RUN_TIME_ARGS = ["--run-time", "2026-03-19T02:00:00Z"]


def run(*args):
    assert main(list(map(str, args))) == 0


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["mine"],
        ["mine", "in"],
        ["analyze", "in"],
        ["stats", "in", "out", "yesterday"],
    ],
)
def test_missing_or_invalid_arguments_exit_with_code_1(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 1


def test_mining_and_analysis_end_to_end_with_settings_file(spark, tmp_path):
    raw_dir = write_lines(
        tmp_path / "raw", {"a.gz": ["job 1 a failed"], "b.gz": ["job 2 b failed"]}
    )
    (tmp_path / "own.ini").write_text(
        '[masks]\nmasking = [{"regex_pattern": "[0-9]", "mask_with": "D"}]'
    )
    run(
        "mine",
        raw_dir,
        tmp_path / "processed",
        *RUN_TIME_ARGS,
        "--settings",
        tmp_path / "own.ini",
        "--finished-templates",
    )
    run("analyze", tmp_path / "processed", tmp_path / "enriched", *RUN_TIME_ARGS)
    run("enrich", tmp_path / "processed", tmp_path / "planned", *RUN_TIME_ARGS)
    run("analyze-new-templates", tmp_path / "processed", tmp_path / "state")
    [verdict] = json_lines_in(tmp_path / f"enriched/{RUN}-log-analysis")
    assert (verdict["template"], verdict["count"], verdict["level"]) == (
        "job <:D:> <:*:> failed",
        2,
        "ERROR",
    )
    assert [
        action["priority"]
        for action in json_lines_in(tmp_path / f"planned/{RUN}-actions")
    ] == [2]
    assert (tmp_path / "state/verdicts/level=ERROR").exists()


def test_triage_and_export_end_to_end(spark, tmp_path):
    rows_dir = tmp_path / "rows"
    stats_dir = tmp_path / "stats"
    raw_dir = write_lines(
        tmp_path / "raw",
        {"a.gz": ['{"ts": "2026-03-17T10:00:00Z", "event": "disk failed"}']},
    )
    run("structure", raw_dir, rows_dir, "--run-time", "2026-03-18T02:00:00")
    run("backfill-stats", rows_dir, stats_dir, "2026-03-17")
    write_lines(
        tmp_path / "raw",
        {"b.gz": ['{"ts": "2026-03-17T11:00:00Z", "event": "disk failed"}']},
    )
    run("structure", raw_dir, rows_dir, *RUN_TIME_ARGS)
    run("merge-stats", rows_dir, stats_dir, "2026-03-18", RUN_TIME_ARGS[1])
    run("stats", rows_dir, stats_dir, "2026-03-19")
    run("triage", stats_dir, tmp_path, "2026-03-19")
    sql = "SELECT sum(cnt_7d) AS total FROM daily WHERE date >= :since"
    run(
        "export",
        sql,
        tmp_path,
        "--view",
        "daily",
        stats_dir,
        "--parameters",
        '{"since": "2026-03-17"}',
    )
    assert [
        record["label"]
        for record in json_lines_in(tmp_path / "interesting/date=2026-03-19")
    ] == ["IMPORTANT"]
    assert next(tmp_path.glob("results/*/*.csv")).read_text() == "total\n6\n"


@pytest.mark.parametrize(
    ("command", "source", "extra_tables"),
    [
        ("land", "stream_records", []),
        ("stream-mining", "stream_records", []),
        ("stream-daily-counts", "past_rows", []),
        ("stream-unknown-messages", "stream_records", ["past_rows"]),
        ("stream-critical-alerts", "stream_records", ["past_analyses"]),
    ],
)
def test_stream_with_once_flag_processes_backlog_and_stops(
    spark, awkward_data, tmp_path, command, source, extra_tables
):
    write_table(
        tmp_path / "in/1.parquet",
        source,
        [row.values() for row in read_table_rows(awkward_data, source)],
    )
    extra_paths = [f"{awkward_data}/{name}.parquet" for name in extra_tables]
    run(
        command,
        tmp_path / "in",
        tmp_path / "out",
        tmp_path / "progress",
        *extra_paths,
        "--once",
    )
    assert any(
        path.suffix in (".gz", ".parquet") for path in (tmp_path / "out").rglob("*")
    )


def test_stream_applies_masks_from_settings_file(spark, tmp_path):
    write_table(
        tmp_path / "in/1.parquet",
        "stream_records",
        [(1, datetime(2026, 3, 19, tzinfo=UTC), "h", "step 12")],
    )
    (tmp_path / "own.ini").write_text(
        '[masks]\nmasking = [{"regex_pattern": "[0-9]", "mask_with": "D"}]'
    )
    paths = (tmp_path / name for name in ("in", "out", "progress"))
    run(
        "stream-pattern-counts",
        *paths,
        "--once",
        "--settings",
        (tmp_path / "own.ini").as_uri(),
    )
    assert (
        get_pattern_counts_table(spark, str(tmp_path / "out")).read().first().pattern
        == "step <:D:><:D:>"
    )
