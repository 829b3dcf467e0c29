"""Command-line interface with one subcommand per job.

Exits with code 1 on missing or invalid arguments, and with code 2 if an analysis leaves templates unanswered.
"""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.enrichment.calls import Caller, CallPolicy
from logloom.operators.enrichment.models import MODEL_SETTING, load_model
from logloom.operators.verdicts import get_latest_verdicts
from logloom.plans import (
    analysis,
    chain,
    compaction,
    export,
    housekeeping,
    mining,
    nightly,
    statistics,
    structured_rows,
    triage,
)
from logloom.session import get_session
from logloom.settings import load_settings
from logloom.sources.folders import Location
from logloom.sources.log_files import read_summary_files
from logloom.sources.runs import Run
from logloom.sources.streams import read_stream
from logloom.streaming import (
    alerts,
    counts,
    error_feed,
    labelling,
    landing,
    resends,
    sessions,
    volume,
)
from logloom.streaming import mining as continuous_mining

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], int | None]

_EXIT_UNANSWERED = 2


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "input": {"help": "the folder to read"},
    "output": {"help": "the folder to write"},
    "progress": {"help": "the folder in which the stream records how far it has come"},
    "state": {"help": "the folder that carries state from run to run"},
    "date": {"type": date.fromisoformat, "help": "a UTC date, yyyy-mm-dd"},
    "run_at": {"type": _parse_timestamp, "help": "the run_at of the rows to merge"},
    "rows": {"help": "the structured log table, as Parquet"},
    "analyses": {"help": "past analyses, as Parquet"},
    "labels": {"help": "triage labels, as Parquet"},
    "landed": {"help": "the folder of landed log files"},
    "statement": {"help": "SQL with :name parameters"},
    "--parameters": {
        "type": json.loads,
        "default": {},
        "help": "the values of the parameters, as a JSON object",
    },
    "--view": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "PARQUET_FOLDER"),
    },
    "--settings": {"help": "a file with masks and miner settings"},
    "--run-time": {
        "type": _parse_timestamp,
        "help": "names the run (default: now); repeat it to finish a run that stopped",
    },
    "--finished-templates": {
        "action": "store_true",
        "help": "mine all files together instead of each alone",
    },
    "--disjoint-runs": {
        "action": "store_true",
        "help": "add up the runs of mine-new-files instead of taking the last",
    },
    "--file-bytes": {
        "type": int,
        "default": landing.TEXT_BYTES_PER_FILE,
        "help": "the text per file, uncompressed",
    },
    "--skip-errors": {"action": "store_true", "help": "leave out the errors/ folder"},
    "--model": {
        "help": f"package.module:factory of the language model (default: {MODEL_SETTING})"
    },
    "--concurrency": {
        "type": int,
        "default": CallPolicy.concurrency,
        "help": "model calls in flight",
    },
    "--interval": {
        "default": landing.BUFFER_INTERVAL,
        "help": "the time between micro-batches",
    },
    "--once": {
        "action": "store_const",
        "const": None,
        "dest": "interval",
        "help": "work off the backlog and stop",
    },
}
_RUN_OPTIONS = ("input", "output", "--run-time")
_MODEL_OPTIONS = ("--model", "--concurrency")
_STREAM_OPTIONS = ("input", "output", "progress", "--interval", "--once")

_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_command("land", *_STREAM_OPTIONS)
def _land(spark: SparkSession, args: Arguments) -> None:
    """Land the record stream as gzip files in date folders."""
    _run_stream(landing.start_landing, read_stream(spark, args.input), args)


@_command("compact", "input", "output", "--file-bytes")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Copy the landed files into few full-sized ones, keeping every line and its order."""
    compaction.run_compaction(spark, args.input, args.output, args.file_bytes)


@_command("mine", *_RUN_OPTIONS, "--settings", "--finished-templates", "--skip-errors")
def _mine(spark: SparkSession, args: Arguments) -> None:
    """Give every landed line a template, and count lines per template."""
    settings = load_settings(args.settings)
    mining.run_mining(
        spark,
        args.input,
        args.output,
        args.run_time,
        settings,
        args.finished_templates,
        not args.skip_errors,
    )


@_command("mine-new-files", "input", "output", "state", "--settings")
def _mine_new_files(spark: SparkSession, args: Arguments) -> None:
    """Take the files that no earlier run has read into a lasting catalogue."""
    continuous_mining.start_incremental_mining(
        spark,
        args.input,
        args.output,
        args.state,
        settings=load_settings(args.settings),
    ).awaitTermination()


@_command("analyze", *_RUN_OPTIONS, *_MODEL_OPTIONS, "--disjoint-runs")
def _analyze(spark: SparkSession, args: Arguments) -> int:
    """Have a language model rate the templates of all summaries."""
    caller = _build_caller(spark, args)
    analysis.run_analysis(
        spark, args.input, args.output, args.run_time, caller, args.disjoint_runs
    ).show()
    return _exit_code(
        spark, Run(spark, args.output, args.run_time).folder("log-analysis")
    )


@_command("resubmit", "input", "output", *_MODEL_OPTIONS)
def _resubmit(spark: SparkSession, args: Arguments) -> int:
    """Send again the templates of a Parquet call log that never got a usable analysis."""
    analysis.run_resubmission(
        spark.read.parquet(args.input), args.output, _build_caller(spark, args)
    ).show()
    return _exit_code(spark, f"{args.output}/analyses")


@_command("analyze-new-templates", "input", "state", *_MODEL_OPTIONS)
def _analyze_new_templates(spark: SparkSession, args: Arguments) -> None:
    """Rate only the templates without a verdict, and keep the verdict table up to date."""
    analysis.run_incremental_analysis(
        read_summary_files(spark, args.input), args.state, _build_caller(spark, args)
    )


@_command("enrich", *_RUN_OPTIONS, *_MODEL_OPTIONS)
def _enrich(spark: SparkSession, args: Arguments) -> int:
    """Find patterns, analyse templates and plan remediation, in three model stages."""
    lines = read_summary_files(spark, args.input)
    analysis.run_staged_enrichment(
        lines, args.output, args.run_time, _build_caller(spark, args)
    ).show()
    return _exit_code(spark, Run(spark, args.output, args.run_time).folder("actions"))


@_command("land-mine-analyze", *_RUN_OPTIONS, *_MODEL_OPTIONS, "--settings")
def _land_mine_analyze(spark: SparkSession, args: Arguments) -> int:
    """Run landing, mining and analysis as one chain."""
    records = read_stream(spark, args.input)
    settings = load_settings(args.settings)
    chain.run_pipeline(
        records, args.output, args.run_time, _build_caller(spark, args), settings
    ).show()
    if not Run(spark, f"{args.output}/processed", args.run_time).has(
        "template-summary"
    ):
        return 0
    return _exit_code(
        spark,
        Run(spark, f"{args.output}/enriched", args.run_time).folder("log-analysis"),
    )


@_command("nightly", "input", "output", "state", "date", *_MODEL_OPTIONS, "--settings")
def _nightly(spark: SparkSession, args: Arguments) -> None:
    """Add new files to the structured log table, then write the date's statistics and triage labels."""
    caller = _build_caller(spark, args)
    settings = load_settings(args.settings)
    nightly.run_nightly_pipeline(
        spark, args.input, args.output, args.state, args.date, caller, settings
    )


@_command("structure", *_RUN_OPTIONS, "--settings")
def _structure(spark: SparkSession, args: Arguments) -> None:
    """Add the lines of new files to the structured log table."""
    structured_rows.load_new_files(
        spark, args.input, args.output, args.run_time, load_settings(args.settings)
    )


@_command("stats", "rows", "output", "date")
def _stats(spark: SparkSession, args: Arguments) -> None:
    """Write one date of the template statistics."""
    if structured_rows.LoadState(spark, args.rows).first_sightings.exists():
        logs_df = structured_rows.read_rows_for_statistics(spark, args.rows, args.date)
    else:
        logs_df = spark.read.parquet(args.rows)
    statistics.run_daily_stats(logs_df, args.output, args.date)


@_command("backfill-stats", "rows", "output", "date")
def _backfill_stats(spark: SparkSession, args: Arguments) -> None:
    """Write the template statistics of every date up to the given one."""
    statistics.backfill_stats(spark.read.parquet(args.rows), args.output, args.date)


@_command("merge-stats", "rows", "output", "date", "run_at")
def _merge_stats(spark: SparkSession, args: Arguments) -> None:
    """Extend the statistics by one date, and correct earlier dates for one run's late rows."""
    previous_date = args.date - timedelta(days=1)
    statistics.merge_late_rows(
        spark.read.parquet(args.rows),
        args.output,
        args.run_at,
        previous_date,
        args.date,
    )


@_command("triage", "input", "output", "date", *_MODEL_OPTIONS)
def _triage(spark: SparkSession, args: Arguments) -> None:
    """Label the templates in one date of the statistics IMPORTANT, SUSPICIOUS or NOISE."""
    triage.run_triage(
        spark, args.input, args.output, args.date, _build_caller(spark, args)
    )


@_command("drop-noise", "rows", "labels", "output")
def _drop_noise(spark: SparkSession, args: Arguments) -> None:
    """Copy the log rows whose template was not labelled NOISE at the time."""
    housekeeping.run_noise_filter(
        spark.read.parquet(args.rows), spark.read.parquet(args.labels), args.output
    ).show()


@_command("retention", "input", "output", "date")
def _retention(spark: SparkSession, args: Arguments) -> None:
    """Sort a Parquet file listing into retained and expired files."""
    housekeeping.run_retention(spark.read.parquet(args.input), args.output, args.date)


@_command("export", "statement", "output", "--parameters", "--view")
def _export(spark: SparkSession, args: Arguments) -> None:
    """Run SQL and save the result as CSV files."""
    for name, path in args.view:
        spark.read.parquet(path).createOrReplaceTempView(name)
    print(
        export.export_query(spark, args.statement, args.parameters, args.output).folder
    )


@_command("stream-mining", *_STREAM_OPTIONS, "--settings")
def _stream_mining(spark: SparkSession, args: Arguments) -> None:
    """Mine the record stream with one lasting miner per sender."""
    _run_stream(
        continuous_mining.start_online_mining, read_stream(spark, args.input), args
    )


@_command("stream-labelling", *_STREAM_OPTIONS, "landed", "--settings")
def _stream_labelling(spark: SparkSession, args: Arguments) -> None:
    """Mine the landed files once, and label the record stream with their templates."""
    _run_stream(
        labelling.start_live_labelling,
        read_stream(spark, args.input),
        args,
        landed=args.landed,
    )


@_command("stream-volume", *_STREAM_OPTIONS)
def _stream_volume(spark: SparkSession, args: Arguments) -> None:
    """Measure what each sender delivers per landing interval."""
    _run_stream(volume.start_arrival_volume, read_stream(spark, args.input), args)


@_command("stream-drop-resends", *_STREAM_OPTIONS)
def _stream_deduplicate(spark: SparkSession, args: Arguments) -> None:
    """Store the record stream without resent records."""
    _run_stream(resends.start_dropping_resends, read_stream(spark, args.input), args)


@_command("stream-pattern-counts", *_STREAM_OPTIONS, "--settings")
def _stream_pattern_counts(spark: SparkSession, args: Arguments) -> None:
    """Count message patterns in five-minute windows."""
    _run_stream(counts.start_pattern_counts, read_stream(spark, args.input), args)


@_command("stream-error-rates", *_STREAM_OPTIONS)
def _stream_error_rates(spark: SparkSession, args: Arguments) -> None:
    """Flag services with a high share of errors."""
    _run_stream(counts.start_error_rates, read_stream(spark, args.input), args)


@_command("stream-daily-counts", *_STREAM_OPTIONS)
def _stream_daily_counts(spark: SparkSession, args: Arguments) -> None:
    """Keep daily counts per template and service as the structured log table grows."""
    _run_stream(
        counts.start_daily_counts, read_stream(spark, args.input, "past_rows"), args
    )


@_command("stream-error-feed", *_STREAM_OPTIONS)
def _stream_error_feed(spark: SparkSession, args: Arguments) -> None:
    """Keep a table of the errors of the last six hours."""
    _run_stream(error_feed.start_error_feed, read_stream(spark, args.input), args)


@_command("stream-sessions", *_STREAM_OPTIONS)
def _stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Assemble requests into sessions."""
    _run_stream(sessions.start_request_sessions, read_stream(spark, args.input), args)


@_command("stream-unknown-messages", *_STREAM_OPTIONS, "rows", "--settings")
def _stream_unknown_messages(spark: SparkSession, args: Arguments) -> None:
    """Announce messages that no template of the structured log table explains."""
    known_templates = spark.read.parquet(args.rows).select(
        F.col("template_text").alias("template")
    )
    _run_stream(
        alerts.start_unknown_messages,
        read_stream(spark, args.input),
        args,
        known=known_templates,
    )


@_command("stream-critical-alerts", *_STREAM_OPTIONS, "analyses", "--settings")
def _stream_critical_alerts(spark: SparkSession, args: Arguments) -> None:
    """Alert on events that match a template rated CRITICAL."""
    verdicts = get_latest_verdicts(spark.read.parquet(args.analyses))
    _run_stream(
        alerts.start_critical_alerts,
        read_stream(spark, args.input),
        args,
        verdicts=verdicts,
    )


def _build_caller(spark: SparkSession, args: Arguments) -> Caller:
    return Caller(
        load_model(spark, args.model), CallPolicy(concurrency=args.concurrency)
    )


def _exit_code(spark: SparkSession, output_path: str) -> int:
    return 0 if Location(spark, output_path).is_complete() else _EXIT_UNANSWERED


def _run_stream(
    start_query: Callable, stream: DataFrame, args: Arguments, **kwargs: object
) -> None:
    if "settings" in args:
        kwargs["settings"] = load_settings(args.settings)
    start_query(
        stream,
        output=args.output,
        progress=args.progress,
        interval=args.interval,
        **kwargs,
    ).awaitTermination()


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        self.print_usage(sys.stderr)
        self.exit(1, f"{self.prog}: {message}\n")


def main(argv: Sequence[str] | None = None) -> int:
    parser = _Parser(prog="logloom", description="Log analytics jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(handler=handler, run_time=datetime.now(UTC))
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return (
        args.handler(
            SparkSession.getActiveSession() or get_session(f"logloom {args.command}"),
            args,
        )
        or 0
    )
