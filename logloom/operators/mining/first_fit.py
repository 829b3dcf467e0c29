"""In-memory first-fit clustering, which runs within a task and defines the final clusters."""

import math
from collections import defaultdict
from collections.abc import Collection
from operator import eq

from logloom.settings import Settings

_MAX_UNINDEXED_CLUSTERS = 8


class Clusters:
    """The clusters of one bucket, in creation order. A pattern is assigned to the first similar cluster.

    Positional similarity compares a pattern with the template's remaining constant tokens. Set (Jaccard) similarity
    compares it with the cluster's first pattern. In both modes, a cluster that rejects a pattern never accepts it later.
    """

    def __init__(self, settings: Settings):
        self._threshold = settings.threshold
        self._wildcard = settings.wildcard
        self._by_position = settings.similarity == "position"
        self._templates: list[list[str | None]] = []
        self._founders: list[set[str]] = []
        self._index = defaultdict(list)

    def first_similar(self, tokens: list[str]) -> int | None:
        """Return the index of the first similar cluster, or None.

        The oldest clusters receive most lines, so they are scanned directly. The rest are looked up by rare tokens
        in an inverted index.
        """
        for cluster_idx in range(min(len(self._templates), _MAX_UNINDEXED_CLUSTERS)):
            if self._is_similar(cluster_idx, tokens):
                return cluster_idx
        features = self._features(tokens)
        posting_lists = sorted(filter(None, map(self._index.get, features)), key=len)
        max_misses = len(posting_lists) - math.ceil(
            self._threshold * len(features) - 1e-9
        )
        candidates = set().union(*posting_lists[: max(max_misses + 1, 0)])
        return next(
            (
                cluster_idx
                for cluster_idx in sorted(candidates)
                if self._is_similar(cluster_idx, tokens)
            ),
            None,
        )

    def start(self, tokens: list[str]) -> int:
        cluster_idx = len(self._templates)
        self._templates.append(
            [None if token == self._wildcard else token for token in tokens]
        )
        if not self._by_position:
            self._founders.append(set(tokens) - {self._wildcard})
        if cluster_idx >= _MAX_UNINDEXED_CLUSTERS:
            for feature in self._features(tokens):
                self._index[feature].append(cluster_idx)
        return cluster_idx

    def covers(self, cluster_idx: int, tokens: list[str]) -> bool:
        template = self._templates[cluster_idx]
        return sum(map(eq, template, tokens)) + template.count(None) == len(tokens)

    def widen(self, cluster_idx: int, tokens: list[str]) -> None:
        self._templates[cluster_idx] = [
            old if old == new else None
            for old, new in zip(self._templates[cluster_idx], tokens)
        ]

    def template(self, cluster_idx: int) -> str:
        return " ".join(
            [
                self._wildcard if token is None else token
                for token in self._templates[cluster_idx]
            ]
        )

    def _features(self, tokens: list[str]) -> Collection:
        return list(enumerate(tokens)) if self._by_position else set(tokens)

    def _is_similar(self, cluster_idx: int, tokens: list[str]) -> bool:
        if self._by_position:
            return (
                sum(map(eq, self._templates[cluster_idx], tokens)) / len(tokens)
                >= self._threshold
            )
        founder_tokens = self._founders[cluster_idx]
        return (
            len(founder_tokens.intersection(tokens)) / len(founder_tokens.union(tokens))
            >= self._threshold
        )
