import gzip
import json
from collections import Counter
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from logloom.operators.quality import build_file_manifest
from logloom.plans import (
    analysis,
    housekeeping,
    mining,
    statistics,
    structured_rows,
    triage,
)
from logloom.plans.export import export_query, read_export
from logloom.plans.structured_rows import assign_line_ids
from logloom.queries.statistics import ALL_STATS_SQL
from logloom.sources.log_files import list_files, read_logs, read_summary_files
from logloom.sources.partitioned import PartitionedTable
from logloom.sources.runs import read_json_lines
from logloom.sources.tables import read_table
from tests.awkward_tables import TEXTS, read_table_rows
from tests.brute_force import SequentialMiner
from tests.comparing import assert_equals_sql, assert_same_rows
from tests.fake_models import RecordingModel, make_caller_without_backoff
from tests.files import files_under, json_lines_in, write_lines

STARTED_AT = datetime(2026, 3, 18, 21, tzinfo=timezone(timedelta(hours=-5)))
RUN = "2026/03/19/2026-03-19T02-00-00"
DAY = date(2026, 3, 8)
FILES = {
    "2026/03/09/a.gz": TEXTS,
    "2026/03/09/b +%é.gz": TEXTS[::-1],
    "errors/late/2026/03/10/c.gz": ["job x done on east", "", "job y done on east"],
    "plain.log": [f"job n{number % 7}x done by w{number}x" for number in range(3000)],
}


@pytest.fixture
def landed(tmp_path):
    return write_lines(tmp_path / "raw zone", FILES)


def label_lines_sequentially():
    miners = {name: SequentialMiner() for name in FILES}
    return [
        (line, miners[name].add(line))
        for name, lines in FILES.items()
        for line in lines
    ]


def summary_lines(spark, template_counts):
    rows = [
        ("r-template-summary/p", json.dumps({"template": template, "count": count}))
        for template, count in template_counts.items()
    ]
    return spark.createDataFrame(rows, "file_path string, raw string")


def test_mining_writes_logs_and_summary_without_modifying_other_runs(
    spark, landed, tmp_path
):
    output_dir = tmp_path / "processed"
    mining.run_mining(
        spark,
        landed,
        str(output_dir),
        STARTED_AT - timedelta(days=1),
        include_errors=False,
    )
    previous_run_files = files_under(output_dir)
    report = mining.run_mining(spark, landed, str(output_dir), STARTED_AT)

    expected = label_lines_sequentially()
    summary = [
        (line["template"], line["count"])
        for line in json_lines_in(output_dir / f"{RUN}-template-summary")
    ]
    assert (report.file_count, report.line_count, len(report.preview)) == (
        4,
        len(expected),
        20,
    )
    assert_same_rows(read_json_lines(spark, f"{output_dir}/{RUN}-logs"), expected)
    assert summary == sorted(
        Counter(template for _, template in expected).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )
    assert (
        len(json_lines_in(output_dir / "2026/03/18/2026-03-18T02-00-00-logs"))
        == len(expected) - 3
    )
    assert previous_run_files.items() <= files_under(output_dir).items()


def test_mining_preserves_line_order_in_scan_and_across_file_splits(
    spark, landed, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    assert_same_rows(
        mining.label_files(read_logs(spark, landed), in_place_bytes=10**6),
        label_lines_sequentially(),
    )
    numbered_lines = [
        (name, *line)
        for name, lines in FILES.items()
        for line in enumerate(lines, start=1)
    ]
    assert_same_rows(assign_line_ids(read_logs(spark, landed)), numbered_lines)


def test_mining_writes_no_output_for_empty_input(spark, tmp_path):
    input_dir = write_lines(tmp_path / "raw", {"2026/03/09/a.gz": []})
    assert (
        mining.run_mining(
            spark, input_dir, str(tmp_path / "out"), STARTED_AT
        ).line_count
        == 0
    )
    assert not (tmp_path / "out").exists()


def test_manifest_and_listing_include_all_files(spark, landed):
    path_metadata = [
        (None, date(2026, 3, 9)),
        (None, date(2026, 3, 9)),
        ("late", date(2026, 3, 10)),
        (None, None),
    ]
    expected = [
        (
            name,
            *metadata,
            len(lines),
            len("".join(lines).encode()),
            max(map(len, lines)),
        )
        for (name, lines), metadata in zip(FILES.items(), path_metadata)
    ]
    assert_same_rows(build_file_manifest(read_logs(spark, landed)), expected)
    assert_same_rows(list_files(spark, landed).select("file_path"), zip(FILES))


def test_analysis_quarantines_malformed_lines_and_records_failed_batches(
    spark, tmp_path
):
    valid_lines = [
        json.dumps({"template": f"{letter} slow", "count": 3_000_000_000})
        for letter in "abcdefg"
    ]
    input_dir = write_lines(
        tmp_path / "in-template-summary",
        {
            "r1-template-summary/p": [*valid_lines, '{"template": "cut'],
            "r0-template-summary.json": valid_lines,
        },
    )
    # This deliberately corrupt archive verifies that the job never opens non-summary files.
    (tmp_path / "in-template-summary/r1-logs.gz").write_bytes(
        gzip.compress(b'{"template": "no summary"}')[:-9]
    )
    model = RecordingModel(tmp_path / "prompts", poison="g slow")

    analyses_df = analysis.run_analysis(
        spark,
        input_dir,
        str(tmp_path / "out"),
        STARTED_AT,
        make_caller_without_backoff(model),
    )
    assert_same_rows(
        analyses_df.select("template", "count", "level"),
        [(f"{x} slow", 3_000_000_000, "WARNING") for x in "abcde"],
    )
    assert {
        len(line) for line in json_lines_in(tmp_path / f"out/{RUN}-log-analysis")
    } == {7}
    assert [
        line["reason"] for line in json_lines_in(tmp_path / f"out/{RUN}-unanswered")
    ] == ["call_error"] * 2
    assert [
        line["problem"] for line in json_lines_in(tmp_path / f"out/{RUN}-quarantine")
    ] == ["malformed"]
    assert read_summary_files(spark, input_dir).count() == 15


@pytest.mark.parametrize(
    ("task", "calls"), [("patterns", 4), ("analysis", 5), ("actions", 6)]
)
def test_stage_failure_is_isolated_to_its_batch(spark, tmp_path, task, calls):
    model = RecordingModel(tmp_path / "prompts", poison="zebra", task=task)
    lines_df = summary_lines(spark, dict.fromkeys([*"abcde", "zebra"], 1))
    actions_df = analysis.run_staged_enrichment(
        lines_df, str(tmp_path), STARTED_AT, make_caller_without_backoff(model)
    )
    assert_same_rows(
        actions_df.select("template", "priority"), [(letter, 4) for letter in "abcde"]
    )
    assert [line["task"] for line in json_lines_in(tmp_path / f"{RUN}-unanswered")] == [
        task
    ]
    assert len(model.prompts()) == calls
    assert all('"questions"' in prompt for prompt in model.prompts("analysis"))
    assert all('"possibleRootCause"' in prompt for prompt in model.prompts("actions"))
    assert {"name", "description", "examples", "questions"} <= json_lines_in(
        tmp_path / f"{RUN}-patterns"
    )[0].keys()


def test_incremental_analysis_skips_already_analyzed_templates(
    spark, tmp_path, monkeypatch
):
    lines_df = summary_lines(
        spark, {**dict.fromkeys("abcde", 1), "z fail": 2, "known": 9, "uncounted": None}
    )
    initial_rows = [
        ("known", "ERROR", 1),
        ("uncounted", "INFO", 4),
        ("old", "CRITICAL", 5),
    ]
    initial_df = spark.createDataFrame(
        initial_rows, "template string, level string, line_count bigint"
    )

    def run_job(run_name, **model_kwargs):
        model = RecordingModel(tmp_path / run_name, **model_kwargs)
        return (
            analysis.run_incremental_analysis(
                lines_df,
                str(tmp_path / "state"),
                make_caller_without_backoff(model),
                initial_df,
            ),
            model.prompts(),
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(PartitionedTable, "merge_once", lambda *args: 1 / 0)
        run_job("stopped", poison="z fail")
    result_df, prompts = run_job("resumed")
    assert len(prompts) == 1 and prompts[0].count("template=") == 1
    expected = [(letter, "INFO", 1, "added") for letter in "abcde"] + [
        ("z fail", "ERROR", 2, "added")
    ]
    expected += [
        ("known", "ERROR", 9, "refreshed"),
        ("uncounted", "INFO", 4, "refreshed"),
        ("old", "CRITICAL", 5, "kept"),
    ]
    assert_same_rows(result_df, expected)

    result_df, prompts = run_job("again")
    assert prompts == []
    assert_same_rows(result_df.drop("origin"), [row[:3] for row in expected])


def test_reload_inserts_only_new_lines(spark, landed, tmp_path):
    table_path = str(tmp_path / "table")
    initial_count = sum(map(len, FILES.values()))
    structured_rows.load_processed_rows(
        assign_line_ids(read_logs(spark, landed)), table_path, STARTED_AT
    )
    write_lines(
        tmp_path / "raw zone",
        {
            "new.gz": [
                '{"ts": "2026-03-01T02:00:00+05:30", "event": "job k done by me"}'
            ]
        },
    )
    processed_df = structured_rows.load_processed_rows(
        assign_line_ids(read_logs(spark, landed)), table_path, STARTED_AT
    )
    assert processed_df.count() == initial_count + 1
    daily_counts_df = spark.sql(
        "SELECT year, month, day, count(*) FROM processed_rows GROUP BY ALL"
    )
    assert_same_rows(
        daily_counts_df, [(None, None, None, initial_count), ("2026", "02", "28", 1)]
    )
    inserted_df = spark.sql(
        "SELECT template_text, parameters FROM processed_rows WHERE year = '2026'"
    )
    assert_same_rows(inserted_df, [("job <:*:> done <:*:> <:*:>", ["k", "by", "me"])])


def test_statistics_and_triage_overwrite_only_target_date_partition(
    spark, awkward_data, tmp_path
):
    history_df = read_table(spark, awkward_data, "past_rows")
    stats_path = tmp_path / "stats"
    previous_day = date(2026, 3, 7)

    def run_daily_jobs(source_df, day):
        statistics.run_daily_stats(source_df, str(stats_path), day)
        return triage.run_triage(
            spark,
            str(stats_path),
            str(tmp_path),
            day,
            make_caller_without_backoff(RecordingModel(tmp_path / "prompts")),
        )

    run_daily_jobs(history_df, previous_day)
    previous_partitions = [
        stats_path / f"date={previous_day}",
        tmp_path / f"interesting/date={previous_day}",
    ]
    files_before = list(map(files_under, previous_partitions))
    assert run_daily_jobs(history_df, DAY).count() > 1
    assert [
        row.template_id
        for row in run_daily_jobs(
            history_df.filter(F.col("template_id") == "twin"), DAY
        ).collect()
    ] == ["twin"]
    assert (
        all(files_before)
        and list(map(files_under, previous_partitions)) == files_before
    )
    assert_same_rows(
        spark.sql(
            f"SELECT DISTINCT template_id FROM template_stats WHERE date = '{DAY}'"
        ),
        [("twin",)],
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_merging_latest_run_matches_backfill_and_is_idempotent(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    stats_path = tmp_path / "stats"
    history_df = read_table(spark, data_dir, "past_rows")
    latest_run_at = max(row["run_at"] for row in read_table_rows(data_dir, "past_rows"))
    initial_stats = statistics.backfill_stats(
        history_df.filter(F.col("run_at") < latest_run_at),
        str(stats_path),
        DAY - timedelta(days=1),
    ).collect()
    files_before = {
        partition.name: files_under(partition)
        for partition in stats_path.glob("date=*")
    }

    for has_changes in (True, False):
        changes_df = statistics.merge_late_rows(
            history_df, str(stats_path), latest_run_at, DAY - timedelta(days=1), DAY
        )
        assert changes_df.isEmpty() != has_changes
        assert_equals_sql(
            statistics.get_stats_table(spark, str(stats_path)).read(),
            ALL_STATS_SQL,
            data_dir,
        )
    changed_partitions = {
        f"date={row.date}"
        for row in set(
            statistics.get_stats_table(spark, str(stats_path)).read().collect()
        )
        - set(initial_stats)
    }
    assert {
        partition.name
        for partition in stats_path.glob("date=*")
        if files_under(partition) != files_before.get(partition.name)
    } == changed_partitions


def test_export_binds_parameters_as_literals(spark, tmp_path):
    # The text parameter simulates a SQL injection attempt.
    params = {
        "text": "x' OR '1'='1",
        "moment": datetime(2026, 3, 1, 0, 0, 0, 123456, UTC),
    }
    exported = export_query(
        spark,
        "SELECT :text AS text, :moment AS moment, '' AS empty, string(NULL) AS nothing",
        params,
        str(tmp_path),
    )
    assert_same_rows(read_export(spark, exported), [(*params.values(), "", None)])
    assert (
        next((tmp_path / "results").glob("*/*.csv"))
        .read_text()
        .startswith("text,moment,empty,nothing\n")
    )


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = ["".join(chars) for chars in product(["", "a", *'"\\,\n\r \0#'], repeat=3)]
    rows = [(text, text[::-1]) for text in texts] + [(None, None)]
    spark.createDataFrame(rows, "first string, last string").createOrReplaceTempView(
        "texts"
    )
    assert_same_rows(
        read_export(
            spark, export_query(spark, "SELECT * FROM texts", {}, str(tmp_path))
        ),
        rows,
    )


def test_housekeeping_jobs_route_rows_to_expected_outputs(
    spark, awkward_data, tmp_path
):
    def load_table(name):
        return read_table(spark, awkward_data, name)

    tiers_df = housekeeping.run_retention(
        load_table("stored_objects"), f"{tmp_path}/tiers", date(2026, 3, 21)
    )
    assert {
        row.tier
        for row in spark.read.parquet(f"{tmp_path}/tiers/status=retained").collect()
    } == {"hot", "cold"}
    assert (
        spark.read.parquet(f"{tmp_path}/tiers/status=expired").count()
        == tiers_df.filter("tier = 'expired'").count()
    )

    parsed_df = housekeeping.quarantine_bad_summaries(
        load_table("summary_lines"), f"{tmp_path}/bad"
    )
    assert (
        len(json_lines_in(tmp_path / "bad"))
        == parsed_df.dropna(subset="problem").count()
    )

    failed_df = housekeeping.split_recorded_calls(
        load_table("model_calls"), f"{tmp_path}/calls"
    )
    usable_df = spark.read.parquet(f"{tmp_path}/calls/status=usable")
    assert_same_rows(
        failed_df.select("call_id", "sent").union(usable_df.select("call_id", "sent")),
        load_table("model_calls").select("call_id", "sent"),
    )

    savings_df = housekeeping.run_noise_filter(
        load_table("past_rows"), load_table("triage_labels"), f"{tmp_path}/kept"
    )
    retained_df = spark.read.parquet(f"{tmp_path}/kept")
    assert_same_rows(
        retained_df.groupBy("service").count(),
        savings_df.selectExpr("service", "line_count - dropped"),
    )
    assert {row.label for row in retained_df.collect()} == {
        "IMPORTANT",
        "SUSPICIOUS",
        None,
    }
