"""Task-local template scoring: find the template most similar to a line and generalize it to match the line."""

from collections import defaultdict
from collections.abc import Iterator
from operator import eq

from logloom.settings import Settings

_MAX_UNINDEXED_TEMPLATES = 8


class Template:
    """A mined log template.

    ``tokens`` uses None for wildcards. ``features`` holds the constant tokens, paired with their positions when
    similarity is positional.
    """

    __slots__ = ("serial", "tokens", "wildcards", "features", "text")

    def __init__(self, serial: int):
        self.serial = serial
        self.features = set()


class Bucket:
    """A group of templates with the same token count. Older templates have lower serial numbers."""

    def __init__(self, settings: Settings):
        self._threshold = settings.threshold
        self._wildcard = settings.wildcard
        self._by_position = settings.similarity == "position"
        self._templates = set()
        self._index = None

    def absorb(self, tokens: list[str]) -> Template | None:
        """Generalize the most similar template to match ``tokens`` and return it.

        Return None if no template meets the threshold. Ties go to the template with more wildcards, then to the
        older one.
        """
        token_set = None if self._by_position else set(tokens)
        best_match, best_rank = None, (self._threshold, -1, 0)
        for upper_bound, candidates in (
            self._candidates(tokens) if self._index else ((1, self._templates),)
        ):
            if upper_bound < best_rank[0]:
                break
            for template in candidates:
                if token_set is None:
                    score = sum(map(eq, template.tokens, tokens)) / len(tokens)
                else:
                    overlap = len(token_set & template.features)
                    score = overlap / (
                        len(token_set) + len(template.features) - overlap
                    )
                if (
                    score >= best_rank[0]
                    and (rank := (score, template.wildcards, -template.serial))
                    > best_rank
                ):
                    best_match, best_rank = template, rank
        if best_match and sum(
            map(eq, best_match.tokens, tokens)
        ) + best_match.wildcards < len(tokens):
            self._rewrite(
                best_match,
                [
                    old if old == new else None
                    for old, new in zip(best_match.tokens, tokens)
                ],
            )
        return best_match

    def start(self, tokens: list[str], serial: int) -> Template:
        template = Template(serial)
        self._rewrite(
            template, [None if token == self._wildcard else token for token in tokens]
        )
        self._templates.add(template)
        if self._index is None and len(self._templates) > _MAX_UNINDEXED_TEMPLATES:
            self._index = defaultdict(set)
            for member in self._templates:
                member.features = set()
                self._rewrite(member, member.tokens)
        return template

    def forget(self, template: Template) -> None:
        self._templates.remove(template)
        self._set_features(template, set())

    def _candidates(
        self, tokens: list[str]
    ) -> Iterator[tuple[float, Iterator[Template]]]:
        """Yield a score upper bound and the unseen candidate templates for each of the line's features, rarest first."""
        features = list(enumerate(tokens)) if self._by_position else set(tokens)
        posting_lists, seen = (
            sorted(filter(None, map(self._index.get, features)), key=len),
            set(),
        )
        for miss_count, postings in enumerate(posting_lists):
            yield (len(posting_lists) - miss_count) / len(features), (
                template for template in postings if template not in seen
            )
            seen |= postings

    def _rewrite(self, template: Template, tokens: list[str | None]) -> None:
        template.tokens = tokens
        template.wildcards = tokens.count(None)
        template.text = " ".join(
            [self._wildcard if token is None else token for token in tokens]
        )
        if not self._by_position:
            self._set_features(template, set(tokens) - {None})
        elif self._index is not None:
            self._set_features(
                template, {entry for entry in enumerate(tokens) if entry[1] is not None}
            )

    def _set_features(self, template: Template, features: set) -> None:
        if self._index is not None:
            for feature in template.features - features:
                self._index[feature].remove(template)
                if not self._index[feature]:
                    del self._index[feature]
            for feature in features - template.features:
                self._index[feature].add(template)
        template.features = features
