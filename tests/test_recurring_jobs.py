"""Tests for recurring jobs that process a growing log directory. All log lines are synthetic."""

import gzip
import json
from datetime import UTC, date, datetime

import pytest

from logloom.operators.enrichment.models import keyword_model
from logloom.operators.mining.lineage import resolve_latest_templates
from logloom.plans import structured_rows
from logloom.plans.analysis import run_analysis
from logloom.plans.compaction import run_compaction
from logloom.plans.nightly import run_nightly_pipeline
from logloom.sources.folders import Location
from logloom.sources.log_files import list_files, read_logs
from logloom.streaming.mining import start_incremental_mining
from tests.comparing import assert_same_rows, get_physical_plan
from tests.fake_models import RecordingModel, make_caller_without_backoff
from tests.files import files_under, write_lines
from tests.test_streaming import fail_on_call


def noon(day):
    return datetime(2026, 3, day, 12, tzinfo=UTC)


def make_event(day, text):
    return json.dumps({"ts": noon(day).isoformat(), "service": "auth", "event": text})


def corrupt_files(paths):
    """Zero-fill files, preserving their size, so that a job fails if it rereads one."""
    for path in list(paths):
        path.write_bytes(bytes(path.stat().st_size))


def test_nightly_runs_accumulate_stats_without_rereading_old_files(spark, tmp_path):
    raw_dir, output_dir, state_dir = (
        tmp_path / name for name in ("raw", "out", "state")
    )
    model = RecordingModel(tmp_path / "prompts")

    def run_nightly(day, lines):
        write_lines(
            raw_dir, {f"2026/03/{day:02}/[a]{{b}} c.gz": lines} if lines else {}
        )
        labelled_df = run_nightly_pipeline(
            spark,
            str(raw_dir),
            str(output_dir),
            str(state_dir),
            date(2026, 3, day),
            make_caller_without_backoff(model),
        )
        corrupt_files(raw_dir.rglob("*.gz"))
        return labelled_df.select(
            "template_text", "cnt_24h", "cnt_7d", "first_seen", "label"
        )

    run_nightly(1, [make_event(1, "user alice signed in ok"), "no event"])
    corrupt_files(output_dir.glob("processed_rows/**/*.parquet"))
    second_run_df = run_nightly(10, [make_event(10, "user bob signed in ok")] * 2)
    assert_same_rows(
        second_run_df, [("user <:*:> signed in ok", 2, 2, noon(1), "SUSPICIOUS")]
    )
    expected = [
        ("user <:*:> signed <:*:> ok", 1, 4, noon(1), "NOISE"),
        ("disk failed", 1, 1, noon(11), "IMPORTANT"),
    ]
    third_run_lines = [
        make_event(11, "user eve signed out ok"),
        make_event(9, "user bob signed in ok"),
        make_event(11, "disk failed"),
    ]
    assert_same_rows(run_nightly(11, third_run_lines), expected)
    assert_same_rows(run_nightly(11, []), expected)
    assert (
        len(model.prompts()) == len(list(output_dir.glob("template_stats/date=*"))) == 3
    )


def test_incremental_load_generalizes_stored_template(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    for name in ("alice", "bob"):
        raw_dir = write_lines(
            tmp_path / "raw",
            {f"{name}.gz": [make_event(1, f"user {name} signed in ok")]},
        )
        structured_rows.load_new_files(spark, raw_dir, table_dir, noon(2))
    current_df = structured_rows.read_current_rows(spark, table_dir)
    expected = [("user <:*:> signed in ok", [name]) for name in ("alice", "bob")]
    assert_same_rows(current_df.select("template_text", "parameters"), expected)
    [change] = (
        structured_rows.LoadState(spark, table_dir).templates.read().dropna().collect()
    )
    assert (
        {row.template_id for row in current_df.collect()}
        == {change.template_id}
        != {change.old_id}
    )
    week_df = structured_rows.read_rows_for_statistics(
        spark, table_dir, date(2026, 3, 2)
    )
    assert "PartitionFilters: [(concat_ws" in get_physical_plan(week_df)


def test_sums_disjoint_run_counts_under_latest_template(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    mined_dir = str(tmp_path / "mined")
    batches = [
        ["job a failed on east"] * 5 + [""],
        ["job b failed on east"],
        ["job c failed on west"],
    ]
    for batch_id, lines in enumerate(batches):
        write_lines(tmp_path / "raw", {f"{batch_id}.gz": lines})
        start_incremental_mining(
            spark, raw_dir, mined_dir, str(tmp_path / "state")
        ).awaitTermination()
    analysis_df = run_analysis(
        spark,
        mined_dir,
        str(tmp_path / "out"),
        noon(1),
        make_caller_without_backoff(keyword_model),
        disjoint_runs=True,
    )
    expected = [("job <:*:> failed on <:*:>", 7, "ERROR"), ("", 1, "INFO")]
    assert_same_rows(analysis_df.select("template", "count", "level"), expected)


def test_lineage_resolves_long_chains_and_rejects_cycles(spark):
    lineage_df = spark.range(20).selectExpr(
        "string(id) AS old_template", "string(id + 1) AS template"
    )
    assert_same_rows(
        resolve_latest_templates(lineage_df), [(str(step), "20") for step in range(20)]
    )
    with pytest.raises(ValueError, match="loop"):
        resolve_latest_templates(
            spark.createDataFrame([("a", "b"), ("b", "a")], lineage_df.schema)
        )


@pytest.mark.parametrize("scan", [read_logs, list_files])
def test_hidden_log_file_raises_error_with_path(spark, tmp_path, scan):
    root = write_lines(
        tmp_path,
        {
            "2026/03/09/_a.gz": ["x"],
            "2026/03/09/b.gz": ["y"],
            "2026/03/09/_SUCCESS": [],
        },
    )
    with pytest.raises(ValueError, match="2026/03/09/_a.gz$"):
        scan(spark, root)


def test_compaction_preserves_lines_in_order_and_resumes_after_failure(
    spark, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    files = {
        f"2026/03/09/{i:02}.gz": ["start", *[f"\ufeffline {i} é"] * i]
        for i in range(20)
    }
    files |= {
        "errors/late/2026/03/09/a.gz": ["", "x", ""],
        "plain.log": [f"n{i}" for i in range(500)],
    }
    raw_dir = write_lines(tmp_path / "raw", files)
    output_dir = tmp_path / "out"
    input_files = files_under(tmp_path / "raw")
    fail_on_call(monkeypatch, Location, "move_to", 2)
    with pytest.raises(OSError):
        run_compaction(spark, raw_dir, str(output_dir), file_bytes=700)
    run_compaction(spark, raw_dir, str(output_dir), file_bytes=700)

    for folder in ("2026/03/09", "errors/late/2026/03/09", ""):
        paths = sorted((output_dir / folder).glob("*.gz"))
        texts = [
            gzip.decompress(path.read_bytes()).decode("utf-8-sig") for path in paths
        ]
        expected_lines = [
            line
            for name, lines in files.items()
            if name.rpartition("/")[0] == folder
            for line in lines
        ]
        assert "".join(texts).split("\n") == [*expected_lines, ""]
        assert (
            all(abs(len(text.encode()) - 700) < 15 for text in texts[:-1])
            and len(texts[-1].encode()) < 715
        )
    output_files = files_under(output_dir)
    run_compaction(spark, raw_dir, str(output_dir), file_bytes=700)
    assert (
        files_under(output_dir) == output_files
        and files_under(tmp_path / "raw") == input_files
    )
    with pytest.raises(FileExistsError):
        run_compaction(
            spark, write_lines(tmp_path / "raw", {"new.gz": ["x"]}), str(output_dir)
        )


def test_large_run_compresses_templated_lines(spark, tmp_path):
    raw_dir = write_lines(tmp_path / "raw", {"a.gz": ["job a failed"] * 100_001})
    start_incremental_mining(
        spark, raw_dir, str(tmp_path / "mined"), str(tmp_path / "state")
    ).awaitTermination()
    (logs_dir,) = tmp_path.glob("mined/*/*/*/*-logs")
    assert sum(part.stat().st_size for part in logs_dir.glob("part-*")) < 100_000
    counts_df = spark.read.json(str(logs_dir)).groupBy("raw", "template").count()
    assert_same_rows(counts_df, [("job a failed", "job a failed", 100_001)])


def test_analysis_combines_compressed_and_uncompressed_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("logloom.streaming.mining._MOST_UNCOMPRESSED_LINES", 2)
    raw_dir = str(tmp_path / "raw")
    mined_dir = str(tmp_path / "mined")
    for batch_id, lines in enumerate([["job a failed"] * 5, ["job b failed"]]):
        write_lines(tmp_path / "raw", {f"{batch_id}.gz": lines})
        start_incremental_mining(
            spark, raw_dir, mined_dir, str(tmp_path / "state")
        ).awaitTermination()
    assert {part.suffix for part in tmp_path.glob("mined/*/*/*/*-logs/part-*")} == {
        ".gz",
        ".json",
    }
    analysis_df = run_analysis(
        spark,
        mined_dir,
        str(tmp_path / "out"),
        noon(1),
        make_caller_without_backoff(keyword_model),
        disjoint_runs=True,
    )
    assert_same_rows(analysis_df.select("template", "count"), [("job <:*:> failed", 6)])


def test_large_file_is_distributed_evenly_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("logloom.session._BYTES_PER_TASK", 20_000)
    files = {"long.gz": [f"line {i}" for i in range(20_000)], "short.gz": ["alone"]}
    numbered_df = structured_rows.assign_line_ids(
        read_logs(spark, write_lines(tmp_path, files))
    )
    assert_same_rows(
        numbered_df,
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )
    partition_sizes = (
        numbered_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < 20_000 / 3
