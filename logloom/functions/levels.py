"""Log levels, severities and triage labels, each ordered from least to most important."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")
SEVERITIES = ("INFO", "WARNING", "ERROR", "CRITICAL")
TRIAGE_LABELS = ("NOISE", "SUSPICIOUS", "IMPORTANT")


def label_to_rank(ordered_labels: Sequence[str], label: Column) -> Column:
    """Return the 1-based position of ``label`` in ``ordered_labels``, or 0 for an unknown label."""
    return F.array_position(F.lit(list(ordered_labels)), label).cast("int")


def rank_to_label(ordered_labels: Sequence[str], rank: Column) -> Column:
    """Return the label for a rank, or null for 0. Inverse of ``label_to_rank``."""
    return F.get(F.lit(list(ordered_labels)), rank - 1)


def parse_log_level(text: Column) -> Column:
    """Parse a log level case-insensitively, accepting the Turkish dotless i. Return null for an unknown level."""
    upper = F.translate(text, ascii_lowercase + "ı", ascii_uppercase + "I")
    return rank_to_label(LOG_LEVELS, label_to_rank(LOG_LEVELS, upper))
