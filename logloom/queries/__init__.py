"""Predefined queries over a directory of the tables in ``sources.tables``: ``query(spark, data_dir) -> DataFrame``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant next to a
query is its reference implementation in plain DuckDB SQL, not designed to scale; the tests compare the two.
"""

from datetime import UTC, date, datetime

# Default report date and run timestamp for date-dependent queries.
REPORT_DAY = date(2026, 3, 8)
RUN_TIME = datetime(2026, 3, 19, 2, tzinfo=UTC)
