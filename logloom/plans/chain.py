"""Run landing, mining and analysis as one pipeline, with each stage reading the previous stage's output folder."""

from datetime import datetime

from pyspark.sql import DataFrame

from logloom.operators.enrichment.calls import Caller
from logloom.operators.enrichment.stages import ANALYSIS_SCHEMA
from logloom.plans.analysis import run_analysis
from logloom.plans.mining import run_mining
from logloom.settings import DEFAULTS, Settings
from logloom.sources.folders import Location
from logloom.sources.runs import Run
from logloom.sources.tables import empty_table
from logloom.streaming.landing import start_landing


def run_pipeline(
    records: DataFrame,
    root: str,
    started_at: datetime,
    caller: Caller,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the stream's backlog into ``raw``, mine it into ``processed``, and write analyses to ``enriched``.

    Rerunning with the same ``started_at`` skips completed stages. Returns the analyses.
    """
    spark = records.sparkSession
    raw_path, processed_path, enriched_path = (
        f"{root}/{zone}" for zone in ("raw", "processed", "enriched")
    )
    mining_run = Run(spark, processed_path, started_at)
    if not mining_run.has("template-summary"):
        start_landing(
            records, raw_path, f"{root}/progress", interval=None
        ).awaitTermination()
        if Location(spark, raw_path).exists():
            run_mining(spark, raw_path, processed_path, started_at, settings)
    if not mining_run.has("template-summary"):
        return empty_table(spark, ANALYSIS_SCHEMA)
    return run_analysis(spark, processed_path, enriched_path, started_at, caller)
