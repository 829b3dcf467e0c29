"""Tests for rerunning jobs that call a model after an outage, a task failure or an input change."""

import io
import json
import os
import urllib.error
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from logloom.cli import main
from logloom.operators.enrichment import replies, stages
from logloom.operators.enrichment.models import (
    MODEL_SETTING,
    MessagesEndpoint,
    keyword_model,
)
from logloom.plans import analysis, statistics, triage
from logloom.queries import enrichment
from logloom.queries.summaries import latest_counts
from logloom.queries.verdicts import current_verdicts
from logloom.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.fake_models import RecordingModel, make_caller_without_backoff
from tests.files import files_under, json_lines_in, write_lines
from tests.test_batch_jobs import RUN, STARTED_AT, summary_lines
from tests.test_enrichment import create_template_batches

DAY = date(2026, 3, 8)


def outage():
    def model(prompt):
        raise ConnectionError("made-up outage")

    return model


def flaky_endpoint():
    """Return a hosted model with a fake URL and a stub transport that fails for about a third of prompts."""

    def send(request, timeout):
        prompt = json.loads(request.data)["messages"][0]["content"]
        if len(prompt) % 3 == 0:
            raise urllib.error.URLError("made-up outage")
        return io.BytesIO(
            json.dumps({"content": [{"text": keyword_model(prompt)}]}).encode()
        )

    return MessagesEndpoint("https://model.invalid/messages", send=send)


def test_outage_is_reported_and_rerun_completes_after_recovery(spark, tmp_path, caplog):
    lines = [json.dumps({"template": letter, "count": 1}) for letter in "abcdefg"]
    input_dir = write_lines(tmp_path / "in", {"r-template-summary/p": lines})
    output_dir = tmp_path / "out"
    command = [
        "analyze",
        input_dir,
        str(output_dir),
        "--run-time",
        STARTED_AT.isoformat(),
    ]
    assert main([*command, "--model", f"{__name__}:outage"]) == 2
    assert (
        "made-up outage" in caplog.text
        and "7 templates are still unanswered" in caplog.text
    )

    flaky_model = RecordingModel(tmp_path / "flaky", poison="template=g")
    healthy_model = RecordingModel(tmp_path / "steady")
    for model, expected_rows, expected_calls in (
        (flaky_model, 5, 2),
        (healthy_model, 7, 1),
        (healthy_model, 7, 1),
    ):
        assert (
            analysis.run_analysis(
                spark,
                input_dir,
                str(output_dir),
                STARTED_AT,
                make_caller_without_backoff(model),
            ).count()
            == expected_rows
        )
        assert len(model.prompts()) == expected_calls and (
            output_dir / f"{RUN}-log-analysis/_SUCCESS"
        ).exists() == (expected_rows == 7)
    assert main(command) == 0


@pytest.mark.parametrize(("task", "calls"), [("patterns", 3), ("actions", 1)])
def test_staged_enrichment_resumes_from_failed_stage(spark, tmp_path, task, calls):
    lines_df = summary_lines(spark, dict.fromkeys([*"abcde", "zebra"]))
    healthy_model = RecordingModel(tmp_path / "steady")
    for model in (
        RecordingModel(tmp_path / "flaky", poison="zebra", task=task),
        healthy_model,
    ):
        actions_df = analysis.run_staged_enrichment(
            lines_df, str(tmp_path), STARTED_AT, make_caller_without_backoff(model)
        )
    assert_same_rows(actions_df.select("template"), zip([*"abcde", "zebra"]))
    assert len(healthy_model.prompts()) == calls
    assert [
        len(json_lines_in(tmp_path / f"{RUN}-{kind}"))
        for kind in ("patterns", "log-analysis")
    ] == [6, 6]


def test_rerun_requests_only_template_missing_from_reply(spark, tmp_path):
    batches = create_template_batches(spark, "abc")
    call_log_dir = str(tmp_path / "log")
    healthy_model = RecordingModel(tmp_path / "steady")
    stages.analyze(
        batches,
        make_caller_without_backoff(
            lambda prompt: json.dumps(json.loads(keyword_model(prompt))[1:])
        ).logging_to(call_log_dir),
    )
    assert (
        stages.analyze(
            batches, make_caller_without_backoff(healthy_model).logging_to(call_log_dir)
        ).results.count()
        == 3
    )
    assert [prompt.count("template=") for prompt in healthy_model.prompts()] == [1]


def test_rerun_after_crash_skips_saved_calls_and_calls_run_in_one_stage(
    spark, tmp_path
):
    batches = create_template_batches(spark, map(str, range(100)))
    call_log_dir = str(tmp_path / "log")
    recording_model = RecordingModel(tmp_path / "killed")
    healthy_model = RecordingModel(tmp_path / "steady")

    def crashing_model(prompt):
        (tmp_path / f"stage-{TaskContext.get().stageId()}").touch()
        return (
            os._exit(1)
            if len(recording_model.prompts()) == 9
            else recording_model(prompt)
        )

    with pytest.raises(Exception, match="exited unexpectedly"):
        stages.analyze(
            batches,
            make_caller_without_backoff(
                crashing_model, concurrency=1, calls_per_save=4
            ).logging_to(call_log_dir),
        )
    assert (
        stages.analyze(
            batches, make_caller_without_backoff(healthy_model).logging_to(call_log_dir)
        ).results.count()
        == 100
    )
    assert (
        len(healthy_model.prompts()) == 20 - 8
        and len(list(tmp_path.glob("stage-*"))) == 1
    )


def test_triage_rerun_preserves_labels_and_empty_input_clears_date(
    spark, medium_data, tmp_path
):
    history_df = read_table(spark, medium_data, "past_rows")
    stats_dir = f"{tmp_path}/stats"
    healthy_model = RecordingModel(tmp_path / "steady")

    def run_stats_and_triage(source_df, model):
        stats_count = statistics.run_daily_stats(source_df, stats_dir, DAY).count()
        return stats_count, collect_sorted_rows(
            triage.run_triage(
                spark, stats_dir, str(tmp_path), DAY, make_caller_without_backoff(model)
            )
        )

    first_result = run_stats_and_triage(history_df, keyword_model)
    assert (
        first_result[1]
        and run_stats_and_triage(history_df, healthy_model) == first_result
        and healthy_model.prompts() == []
    )
    assert run_stats_and_triage(history_df.union(history_df), outage()) == first_result
    assert run_stats_and_triage(history_df.limit(0), keyword_model) == (0, [])


def test_resubmission_sends_only_unanswered_templates_and_completes_after_outage(
    spark, medium_data, tmp_path
):
    calls_df = read_table(spark, medium_data, "model_calls")
    output_dir = tmp_path / "out"
    healthy_model = RecordingModel(tmp_path / "steady")
    recorded_rows = analysis.run_resubmission(
        calls_df, str(output_dir), make_caller_without_backoff(outage())
    ).collect()
    failures = json_lines_in(output_dir / "unanswered")
    assert {row.origin for row in recorded_rows} == {"recorded"} and not (
        output_dir / "analyses/_SUCCESS"
    ).exists()
    assert {failure["error_text"] for failure in failures} == {
        "ConnectionError: made-up outage"
    }

    final_rows = analysis.run_resubmission(
        calls_df, str(output_dir), make_caller_without_backoff(healthy_model)
    ).collect()
    output_files = files_under(output_dir)
    assert (
        len({row.template for row in final_rows})
        == len(final_rows)
        == len(recorded_rows) + len(failures)
    )
    assert_same_rows(
        analysis.run_resubmission(
            calls_df, str(output_dir), make_caller_without_backoff(healthy_model)
        ),
        final_rows,
    )
    assert sum(prompt.count("\ncount=") for prompt in healthy_model.prompts()) == len(
        failures
    )
    assert files_under(output_dir) == output_files


@pytest.mark.parametrize(
    ("query", "source", "template"),
    [
        (enrichment.explain_root_causes, latest_counts, "template"),
        (
            enrichment.discover_issue_patterns,
            latest_counts,
            "coalesce(template, examples[0])",
        ),
        (enrichment.plan_remediations, current_verdicts, "template"),
    ],
)
def test_hosted_model_yields_answer_or_failure_for_every_template(
    spark, small_data, request, query, source, template
):
    spark.conf.set(MODEL_SETTING, f"{__name__}:flaky_endpoint")
    request.addfinalizer(lambda: spark.conf.unset(MODEL_SETTING))
    answers_df = query(spark, small_data)
    assert_same_rows(
        answers_df.selectExpr(template), source(spark, small_data).select("template")
    )
    expected = [
        (failure, f"{__name__}:flaky_endpoint") for failure in (None, "call_error")
    ]
    assert_same_rows(answers_df.select("failure", "answered_by").distinct(), expected)


def test_parses_reply_with_duplicate_json_key(spark):
    # Synthetic model reply.
    reply = '[{"template": "a", "level": "INFO", "level": "ERROR"}, {"template": "b", "level": "INFO"}]'
    calls_df = spark.createDataFrame(
        [("analysis", reply, None)], "task string, reply string, error_text string"
    )
    answers_df = replies.flatten_answers(calls_df, "analysis")
    assert_same_rows(
        answers_df.select("template", "level"), [("a", "ERROR"), ("b", "INFO")]
    )
    assert replies.with_elements(calls_df).filter(F.col("reason").isNotNull()).isEmpty()
