import io
import json
import urllib.error
from collections import defaultdict

import pytest

from logloom.operators.enrichment import stages
from logloom.operators.enrichment.calls import CallPolicy, call_with_backoff
from logloom.operators.enrichment.models import (
    MessagesEndpoint,
    ThrottlingException,
    keyword_model,
    load_model,
)
from logloom.operators.enrichment.prompts import INSTRUCTIONS, make_batches
from logloom.queries import enrichment
from logloom.queries.sql_parts import keyword_level
from logloom.queries.summaries import DISTINCT_TEMPLATES_SQL, latest_counts
from logloom.queries.verdicts import LATEST_VERDICTS_SQL
from tests.comparing import assert_equals_sql, assert_same_rows
from tests.fake_models import RecordingModel, make_caller_without_backoff

TEMPLATE_SEVERITY_SQL = f"SELECT template, count, {keyword_level('template')} AS level FROM ({DISTINCT_TEMPLATES_SQL})"
PRIORITY_SQL = (
    "list_position(['CRITICAL', 'ERROR', 'WARNING', 'INFO'], level) AS priority"
)


def create_template_batches(spark, templates):
    return make_batches(
        spark.createDataFrame(
            [(text, 7) for text in templates], "template string, count bigint"
        ),
        ["template"],
    )


@pytest.mark.parametrize(
    ("errors", "outcome", "attempts", "expected_pauses"),
    [
        ([], "ok", 1, []),
        (
            [ThrottlingException(), OSError("refused (ThrottlingException)")],
            "ok",
            3,
            [2, 4],
        ),
        ([ThrottlingException(), OSError("throttling by proxy")], "failed", 2, [2]),
        ([ThrottlingException()] * 9, "exhausted", 5, [2, 4, 8, 16, 32]),
    ],
)
def test_only_throttling_is_tried_again(errors, outcome, attempts, expected_pauses):
    pending, pauses = iter(errors), []

    def call():
        for error in pending:
            raise error
        return "reply"

    result = call_with_backoff(call, CallPolicy(pause=pauses.append))
    assert result[:3] == (outcome, attempts, sum(expected_pauses))
    assert pauses == expected_pauses


def test_endpoint_sends_the_prompt_and_reports_throttling(monkeypatch):
    # The address and the key are made up; nothing is sent anywhere.
    monkeypatch.setenv("MODEL_KEY", "not-a-real-key")
    requests = []

    def send(request, timeout):
        requests.append(request)
        if len(requests) == 1:
            raise urllib.error.HTTPError(
                request.full_url, 429, "Too Many Requests", {}, None
            )
        return io.BytesIO(b'{"content": [{"type": "text", "text": "[]"}]}')

    model = MessagesEndpoint(
        "https://model.invalid/messages",
        {"model": "m"},
        {"Key": "MODEL_KEY"},
        send=send,
    )
    result = call_with_backoff(
        lambda: model("hello"), CallPolicy(pause=lambda seconds: None)
    )
    assert (result.attempts, result.reply) == (2, "[]")
    assert json.loads(requests[0].data) == {
        "model": "m",
        "messages": [{"role": "user", "content": "hello"}],
    }
    assert requests[0].get_header("Key") == "not-a-real-key"


def shouting_model():
    return str.upper


def test_a_model_is_loaded_by_name(spark):
    assert load_model(spark) is keyword_model
    assert load_model(spark, f"{__name__}:shouting_model")("a") == "A"


def test_only_valid_answers_about_what_was_sent_are_accepted(spark):
    # A made-up reply with every kind of fault.
    reply = [
        "not an object",
        {"template": "a", "level": "SEVERE"},
        {
            "template": "a",
            "level": "ERROR",
            "count": 999,
            "impact": 5,
            "extra": 1,
            "patternName": "cut \ud83d",
        },
        {"template": "a", "level": "INFO"},
        {"template": "b", "level": "info"},
        {"template": "invented", "level": "INFO"},
    ]
    text = json.dumps(reply, ensure_ascii=False)
    accepted, unanswered = stages.analyze(
        create_template_batches(spark, "abc"),
        make_caller_without_backoff(lambda prompt: text),
    )
    assert_same_rows(accepted, [(0, "a", 7, "ERROR", "cut ?", None, None, None)])
    assert sorted(
        (json.loads(row.item)["template"], row.reason) for row in unanswered.collect()
    ) == [
        ("b", "no_valid_answer"),
        ("c", "no_valid_answer"),
    ]


def test_triage_accepts_only_known_labels_and_ids(spark):
    text = json.dumps(
        [
            {"template_id": key, "label": label}
            for key, label in zip("abz", ["NOISE", "URGENT", "NOISE"])
        ]
    )
    batches = make_batches(
        spark.createDataFrame([("a",), ("b",)], "template_id string"), ["template_id"]
    )
    assert_same_rows(
        stages.triage(
            batches, make_caller_without_backoff(lambda prompt: text)
        ).results,
        [("a", "NOISE")],
    )


def test_a_reply_is_paid_for_once_however_often_it_is_read(spark, tmp_path):
    model = RecordingModel(
        tmp_path / "prompts", poison="template=k", error="ThrottlingException"
    )
    accepted, unanswered = stages.analyze(
        create_template_batches(spark, "abcdefghijk"),
        make_caller_without_backoff(model),
    )
    assert (accepted.count(), accepted.count()) == (10, 10)
    assert [(row.reason, row.attempts) for row in unanswered.collect()] == [
        ("throttled", 5)
    ]
    assert len(model.prompts()) == 2 + 5


def test_a_second_attempt_sends_only_the_prompts_without_a_usable_reply(
    spark, tmp_path
):
    batches = create_template_batches(spark, "abcdefghijklmnop")
    log = str(tmp_path / "log")
    flaky = RecordingModel(tmp_path / "flaky", poison="template=f")
    steady = RecordingModel(tmp_path / "steady")
    assert (
        stages.analyze(
            batches,
            make_caller_without_backoff(flaky, calls_per_save=2).logging_to(log),
        ).results.count()
        == 11
    )
    assert (
        stages.analyze(
            batches, make_caller_without_backoff(steady).logging_to(log)
        ).results.count()
        == 16
    )
    assert (len(flaky.prompts()), len(steady.prompts())) == (4, 1)


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_batches_are_full_repeatable_and_in_their_prompts(
    spark, request, many_partitions, tables
):
    data_dir = request.getfixturevalue(tables)
    rendered = enrichment.render_prompt_batches(spark, data_dir)
    batches = defaultdict(list)
    assert_same_rows(
        rendered.select("template", "count"), latest_counts(spark, data_dir)
    )
    assert_same_rows(rendered, enrichment.render_prompt_batches(spark, data_dir))
    for row in rendered.orderBy("slot").collect():
        batches[row.batch_id, row.prompt].append(row)
    assert sum(len(rows) != 5 for rows in batches.values()) <= 1
    for (_, prompt), rows in batches.items():
        lines = [
            f"count={json.dumps(row['count'])} length={len(row.template)} template={row.template}"
            for row in rows
        ]
        assert [row.slot for row in rows] == [1, 2, 3, 4, 5][: len(rows)]
        assert prompt == "\n".join([INSTRUCTIONS["analysis"], *lines])


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_every_template_passes_through_every_stage_unchanged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    explained = enrichment.explain_root_causes(spark, data_dir)
    assert_equals_sql(
        explained.select("template", "count", "level"), TEMPLATE_SEVERITY_SQL, data_dir
    )
    examples = enrichment.discover_issue_patterns(spark, data_dir).selectExpr(
        "explode(examples) AS template", "invented_examples"
    )
    assert_equals_sql(
        examples,
        f"SELECT template, 0 AS invented_examples FROM ({TEMPLATE_SEVERITY_SQL})",
        data_dir,
    )
    for query, source in (
        (enrichment.staged_enrichment_job, TEMPLATE_SEVERITY_SQL),
        (enrichment.plan_remediations, LATEST_VERDICTS_SQL),
    ):
        planned = query(spark, data_dir).select("template", "level", "priority")
        assert_equals_sql(
            planned, f"SELECT template, level, {PRIORITY_SQL} FROM ({source})", data_dir
        )


def test_analyses_are_ranked_by_severity_within_their_batch(spark):
    analyses = stages.analyze(
        create_template_batches(spark, ["a", "b slow", "c FATAL", "d fail"]),
        make_caller_without_backoff(keyword_model),
    ).results
    ranked = stages.rank_within_batches(analyses).select("rank", "template")
    assert_same_rows(ranked, enumerate(["c FATAL", "d fail", "b slow", "a"], start=1))
