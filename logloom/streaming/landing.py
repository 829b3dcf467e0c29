"""Land the record stream as gzip text files partitioned by date."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.times import utc_date
from logloom.operators.core.joins import sized_for_join
from logloom.operators.events import parse_events
from logloom.operators.quality import BUFFER_SECONDS, MAX_RECORD_LENGTH
from logloom.sources.folders import Location
from logloom.sources.line_files import move_line_files, stage_line_files
from logloom.sources.log_files import ERRORS_FOLDER, get_parent_folder, read_logs
from logloom.sources.staging import stage_and_publish
from logloom.sources.streams import start_batches, get_batch_step_name
from logloom.sources.tables import empty_table

BUFFER_INTERVAL = f"{BUFFER_SECONDS} seconds"
TEXT_BYTES_PER_FILE = 128 << 20


def get_rejection_reason(
    payload: Column, max_length: int = MAX_RECORD_LENGTH
) -> Column:
    """Return the rejection reason (``blank`` or ``oversize``), or null for a valid record."""
    is_blank = payload.isNull() | payload.rlike(r"^[ \t\r\n]*+\z")
    return F.when(is_blank, "blank").when(F.length(payload) > max_length, "oversize")


def route_records(
    records: DataFrame, max_length: int = MAX_RECORD_LENGTH, require_json: bool = False
) -> DataFrame:
    """Derive each record's output ``folder`` and its ``text``, normalized to LF with the final newline removed."""
    payload = F.coalesce("payload", F.lit(""))
    reason = get_rejection_reason(payload, max_length)
    if require_json:
        records = parse_events(records, [], column="payload")
        reason = reason.when(~F.col("is_event"), "invalid-json")
    error_folder = F.concat(F.lit(f"{ERRORS_FOLDER}/"), reason)
    return records.select(
        "arrived_at",
        "record_id",
        F.concat_ws(
            "/",
            error_folder,
            F.date_format(utc_date(F.col("arrived_at")), "yyyy/MM/dd"),
        ).alias("folder"),
        F.regexp_replace(F.regexp_replace(payload, r"\r\n?", "\n"), r"\n\z", "").alias(
            "text"
        ),
    )


def start_landing(
    records: DataFrame,
    output: str,
    progress: str,
    interval: str | None = BUFFER_INTERVAL,
    file_bytes: int = TEXT_BYTES_PER_FILE,
    max_length: int = MAX_RECORD_LENGTH,
    require_json: bool = False,
) -> StreamingQuery:
    """Write valid records under ``yyyy/MM/dd`` and rejected records under ``errors/<type>/yyyy/MM/dd``.

    Within a batch, each folder's records are split into files of about ``file_bytes`` uncompressed. Files are staged
    in a hidden folder and then moved, so readers never see a partial file and a restart writes no duplicates.
    """
    root = Location(records.sparkSession, output)

    def write_files(routed: DataFrame, staging_dir: str) -> None:
        file_count = F.ceil(F.sum(F.octet_length("text") + 1) / file_bytes).alias(
            "files"
        )
        files_per_folder, _ = sized_for_join(routed.groupBy("folder").agg(file_count))
        file_index = F.pmod(F.xxhash64("record_id"), F.col("files"))
        bucketed = routed.join(files_per_folder, "folder").withColumn(
            "part", file_index
        )
        stage_line_files(bucketed, ["arrived_at", "record_id"], staging_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        stage = partial(write_files, route_records(batch, max_length, require_json))
        stage_and_publish(
            root / "_landing",
            get_batch_step_name(batch, batch_id),
            stage,
            partial(move_line_files, root),
        )

    return start_batches(records, process_batch, progress, interval)


def read_landed(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``folder`` and ``raw`` text of every landed line."""
    if not Location(spark, output).exists():
        return empty_table(spark, "folder string, raw string")
    return read_logs(spark, output).select(
        get_parent_folder(F.col("file_path")).alias("folder"), "raw"
    )
