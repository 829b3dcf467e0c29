"""Evaluate masks and miner settings against ground-truth templates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.core.joins import with_group_aggregates
from logloom.operators.mining.catalogue import assign_final_templates
from logloom.settings import DEFAULTS, Settings


def evaluate_against_known_templates(
    df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Mine templates from ``message`` alone, then compare the clusters with the ground-truth ``template_id``.

    For each known template, ``main_template`` is the mined template assigned the most of its lines. ``completeness``
    is the fraction of its lines in that cluster, and ``purity`` is the fraction of the cluster they make up. Both are 1
    if and only if the template was recovered, which is the grouping accuracy criterion of Zhu et al. (ICSE-SEIP 2019).
    """
    ground_truth = df.select("template_id", "message").dropna()
    labelled = assign_final_templates(
        ground_truth, "message", order=(), keep=["template_id"], settings=settings
    )
    overlaps = labelled.groupBy("template_id", "template").agg(
        F.count("*").alias("lines")
    )
    with_cluster_sizes = with_group_aggregates(
        overlaps, ["template"], cluster_lines=F.sum("lines")
    )
    main_cluster = F.max(F.struct("lines", "template", "cluster_lines"))
    return with_cluster_sizes.groupBy("template_id").agg(
        F.sum("lines").alias("line_count"),
        F.count("*").alias("cluster_count"),
        main_cluster["template"].alias("main_template"),
        (main_cluster["lines"] / F.sum("lines")).alias("completeness"),
        (main_cluster["lines"] / main_cluster["cluster_lines"]).alias("purity"),
    )
