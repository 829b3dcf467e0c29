from datetime import UTC, datetime

from logloom.operators.events import parse_events
from tests.comparing import assert_same_rows


def parse_lines(spark, lines, fields, **options):
    return parse_events(
        spark.createDataFrame([(line,) for line in lines], "raw string"),
        fields,
        **options,
    )


def test_event_must_be_a_single_valid_json_object(spark):
    valid = ["{}", ' {"a": {"b": [1]}}\r\n', '{"_seal": 1}']
    # Synthetic malformed lines, most of which a lenient parser would accept.
    malformed = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1},{"a":2}',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
    ]
    malformed += ['{"a":1', '[{"a":1}]', '{}],"items":[{},{}', '{"a":1}]}', "", None]
    expected = [(line, line in valid) for line in valid + malformed]
    assert_same_rows(parse_lines(spark, valid + malformed, []), expected)


def test_timestamps_must_be_valid_and_include_a_timezone(spark):
    noon = datetime(2026, 3, 9, 12, tzinfo=UTC)
    expected = {
        "2026-03-09T12:00:00Z": noon,
        "2026-03-09T17:30:00.000+05:30": noon,
        "2026-03-09T04:00:00.000001-0800": noon.replace(microsecond=1),
        "2026-03-09T13:00+01": noon,
        "2026-03-09T12:00:00,5Z": noon.replace(microsecond=500_000),
        "2026-03-09T12:00:00": None,
        "2026-02-30T12:00:00Z": None,
        "2026-03-09T25:00:00Z": None,
        "2026-03-09": None,
        "now": None,
    }
    expected_by_line = {f'{{"ts": "{text}"}}': ts for text, ts in expected.items()}
    assert_same_rows(
        parse_lines(spark, expected_by_line, ["ts"]).select("raw", "ts"),
        expected_by_line.items(),
    )


def test_message_falls_back_from_error_to_event_to_raw_line(spark):
    expected = {
        '{"error": {"message": "m"}, "event": "e"}': "m",
        '{"error": {"message": ""}, "event": "e"}': "e",
        '{"error": "plain", "event": "e"}': "plain",
        '{"error": 5, "event": ""}': '{"error": 5, "event": ""}',
    }
    assert_same_rows(
        parse_lines(spark, expected, ["message"]).select("raw", "message"),
        expected.items(),
    )


def test_level_aliases_normalize_known_misspellings(spark):
    expected = {
        '{"lvl": "inf0"}': "INFO",
        '{"lvl": "Warn"}': "WARN",
        '{"lvl": "EROR"}': None,
    }
    events_df = parse_lines(spark, expected, ["level"], level_aliases={"inf0": "INFO"})
    assert_same_rows(events_df.select("raw", "level"), expected.items())
