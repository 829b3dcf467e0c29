"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Each operator reads only the specified columns and returns its
own output columns, so other input columns cannot cause name collisions. Ids are integers. Texts are never
truncated, and empty input yields an empty result with the same output schema.

Text operators lower ``spark.sql.execution.arrow.maxBytesPerBatch`` unless it is already set in the session.
"""
