"""Match patterns against a fixed catalogue of templates.

A template *matches* a pattern if both have the same token count and are equal wherever the template has no wildcard.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.functions.tokens import fingerprint
from logloom.operators.core.groups import python_values
from logloom.operators.core.joins import BloomFilter, null_safe_join, sized_for_join
from logloom.operators.core.projection import with_columns_no_pushdown
from logloom.session import materialize_with_metrics, estimate_task_count
from logloom.settings import DEFAULTS, Settings

BROADCAST_CATALOGUE_BYTES = 8 << 20
_OVERHEAD_PER_TEMPLATE = 32
_OVERHEAD_PER_ROW = 64


class TemplateMatcher:
    """Finds each row's first matching ``template`` in a catalogue, in ascending order of ``order_by``.

    ``order_by`` names catalogue columns, or ``fewest_wildcards`` or ``most_wildcards``. A catalogue that fits in
    ``broadcast_bytes`` is broadcast and matched without a shuffle. A larger one is matched with equi-joins.
    """

    def __init__(
        self,
        catalogue: DataFrame,
        order_by: Sequence[str] = ("template",),
        settings: Settings = DEFAULTS,
        broadcast_bytes: int = BROADCAST_CATALOGUE_BYTES,
    ):
        self._fields = catalogue.schema.toNullable()
        self._prefer = order_by
        self._wildcard = settings.wildcard
        tokens = F.split("template", " ")
        wildcard_count = F.array_size(tokens) - F.array_size(
            F.array_remove(tokens, self._wildcard)
        )
        sort_keys = {
            "fewest_wildcards": wildcard_count,
            "most_wildcards": -wildcard_count,
        }
        self._catalogue, metrics = materialize_with_metrics(
            catalogue.dropna(subset="template").withColumns(sort_keys),
            size=F.sum(F.octet_length("template") + _OVERHEAD_PER_TEMPLATE),
            count=F.count("*"),
        )
        self._ranked = None
        if (metrics["size"] or 0) <= broadcast_bytes:
            ranked = self._catalogue.toArrow().sort_by(
                [(name, "ascending") for name in order_by]
            )
            self._ranked = catalogue.sparkSession.sparkContext.broadcast(
                ranked.select(self._fields.names)
            )
        else:
            self._anchors, anchor_count = sized_for_join(
                self._find_anchors(), otherwise="shuffle_hash"
            )
            self._anchor_sieve = BloomFilter(self._anchors, "anchor", anchor_count)
            self._template_sieve = BloomFilter(
                self._catalogue, "template", metrics["count"]
            )

    def match(self, rows: DataFrame, column: str = "pattern") -> DataFrame:
        """Add the catalogue's columns to every row; they are null where no template matches ``column``."""
        return (
            self._match_by_joins(rows, column)
            if self._ranked is None
            else self._match_in_place(rows, column)
        )

    def _match_in_place(self, rows: DataFrame, column: str) -> DataFrame:
        broadcast_catalogue = self._ranked
        wildcard = self._wildcard

        def match_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            catalogue, trie = broadcast_catalogue.value, None
            for batch in batches:
                trie = trie or _build_trie(catalogue["template"].to_pylist())
                patterns = python_values(batch[column])
                ranks = {
                    text: _find_first_match(trie, text, wildcard)
                    for text in set(patterns)
                    if text is not None
                }
                matched = catalogue.take(pa.array(map(ranks.get, patterns), pa.int64()))
                columns = [
                    *batch.columns,
                    *(values.combine_chunks() for values in matched.columns),
                ]
                yield pa.record_batch(
                    columns, names=[*batch.column_names, *matched.column_names]
                )

        return rows.mapInArrow(match_batches, StructType([*rows.schema, *self._fields]))

    def _find_anchors(self) -> DataFrame:
        """Pair each template's least frequent constant token (``anchor``) with its wildcard mask (``shape``)."""
        templates = (
            self._catalogue.select("template")
            .distinct()
            .withColumn("digest", fingerprint(F.col("template")))
        )
        constants = _features(templates, "template", self._wildcard).select(
            "digest", "anchor"
        )
        frequencies = constants.groupBy("anchor").agg(F.count("*").alias("holders"))
        with_frequency = null_safe_join(
            constants, frequencies.hint("shuffle_hash"), ["anchor"]
        )
        anchors = with_frequency.groupBy("digest").agg(
            F.min_by("anchor", "holders").alias("anchor")
        )
        mask = F.transform(
            F.split("template", " "),
            lambda token: F.when(token == self._wildcard, "*").otherwise("."),
        )
        shapes = templates.select(
            "digest", F.array_join(mask, "").cast("binary").alias("shape")
        )
        return (
            shapes.join(anchors.hint("shuffle_hash"), "digest")
            .select("anchor", "shape")
            .distinct()
        )

    def _match_by_joins(self, rows: DataFrame, column: str) -> DataFrame:
        """Mask each pattern with the shapes whose anchors it contains, and equi-join the candidates to the catalogue.

        Bloom filters drop non-anchor tokens and unmatched candidates before the shuffle. The catalogue is the build
        side of each join and the rest is streamed, so no task has to buffer the rows of a frequent anchor or template.
        """
        indexed, metrics = materialize_with_metrics(
            rows.withColumn("_row", F.monotonically_increasing_id()),
            size=F.sum(F.octet_length(column) + _OVERHEAD_PER_ROW),
        )
        features = _features(
            indexed.select("_row", F.col(column).alias("pattern")),
            "pattern",
            self._wildcard,
        )
        shapes = self._anchor_sieve.sift(features).join(self._anchors, "anchor")

        def mask_token(token: Column, position: Column) -> Column:
            return F.when(
                F.substr("shape", position + 1, F.lit(1)) == F.lit(b"*"), self._wildcard
            ).otherwise(token)

        masked = F.array_join(F.transform(F.split("pattern", " "), mask_token), " ")
        candidates = self._template_sieve.sift(
            with_columns_no_pushdown(shapes, {"template": masked}).select(
                "_row", "template"
            )
        )
        ranked_entry = F.struct(
            F.struct(*self._prefer), F.struct(*self._fields.names).alias("entry")
        )
        best_per_template = self._catalogue.groupBy("template").agg(
            F.min(ranked_entry).alias("_best")
        )
        matches = null_safe_join(
            candidates, best_per_template.hint("shuffle_hash"), ["template"]
        ).select("_row", "_best")
        num_tasks = estimate_task_count(rows.sparkSession, metrics["size"])
        best_per_row = (
            matches.repartition(num_tasks, "_row")
            .groupBy("_row")
            .agg(F.min("_best").alias("_best"))
        )
        joined = indexed.repartition(num_tasks, "_row").join(
            best_per_row.hint("shuffle_hash"), "_row", "left"
        )
        return joined.select(*rows.columns, "_best.entry.*")


def build_most_specific_matcher(
    catalogue: DataFrame, tie_break: str, settings: Settings = DEFAULTS
) -> TemplateMatcher:
    """Build a matcher that picks the most specific template, breaking ties by the smallest ``tie_break`` value."""
    return TemplateMatcher(catalogue, ["fewest_wildcards", tie_break], settings)


def build_most_general_matcher(
    catalogue: DataFrame, settings: Settings = DEFAULTS
) -> TemplateMatcher:
    """Build a matcher that picks the most general template, breaking ties lexicographically."""
    return TemplateMatcher(catalogue, ["most_wildcards", "template"], settings)


def _features(texts: DataFrame, column: str, wildcard: str) -> DataFrame:
    """Explode to one row per ``anchor``: a hash of token count, position and constant token, or of the count alone."""
    tokenized = with_columns_no_pushdown(
        texts, {"tokens": F.split(F.concat(column, F.lit(" ")), " ")}
    )
    return (
        tokenized.withColumn("size", F.array_size("tokens"))
        .select(*texts.columns, "size", F.posexplode_outer("tokens"))
        .filter(F.col("col") != wildcard)
        .select(*texts.columns, F.xxhash64("size", "pos", "col").alias("anchor"))
    )


def _build_trie(templates: list[str]) -> dict:
    """Build a trie keyed by token count and then by token; each leaf is the rank of a template's first occurrence."""
    trie = {}
    for rank, template in enumerate(templates):
        *path, last = template.split(" ")
        node = trie.setdefault(len(path) + 1, {})
        for token in path:
            node = node.setdefault(token, {})
        node.setdefault(last, rank)
    return trie


def _find_first_match(trie: dict, pattern: str, wildcard: str) -> int | None:
    tokens = pattern.split(" ")
    nodes = [trie.get(len(tokens), {})]
    for token in tokens:
        keys = (wildcard,) if token == wildcard else (token, wildcard)
        nodes = [node[key] for node in nodes for key in keys if key in node]
        if not nodes:
            return None
    return min(nodes)
