"""Language identification for texts that may mix several languages.

Each word is assumed to come from a single language, with a likelihood computed from its byte n-grams.
Expectation-maximization (EM) estimates each language's share of the words. A language is added to the mixture only
if it improves the log likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic Detection and
Language Identification of Multilingual Documents", 2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import flat_bytes, list_column, lengths_to_offsets
from logloom.llm.texts import (
    limit_arrow_batch_size,
    sanitize_text,
    slice_bounds,
    slice_batches,
    split_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_SLICE_BYTES = 2 << 20
_NGRAM_ORDERS = 4
_BUCKET_BITS = 17
_BACKGROUND_SHARE = 0.01
_MIN_WORD_LIKELIHOOD = 1e-3
_EM_STEPS = 12
_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang string, share double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities of hashed n-grams. Uses 0.5 MB per language, regardless of corpus size."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Train a model by counting the n-grams in the full text of each labelled document.

    Rows with a null language or no words are ignored, and duplicate rows are counted each time. Tasks emit only
    aggregated counts. To bound the model size, more than ``MAX_LANGUAGES`` distinct labels raise ``ValueError``.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    df = labelled.select(
        F.col(language_column).alias("lang"),
        sanitize_text(F.col(text_column)).alias("text"),
    )
    df = df.filter(F.col("lang").isNotNull())
    if df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language_column} has more than {MAX_LANGUAGES} values."
        )
    partial_counts = df.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, occurrences bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals[
        "occurrences"
    ].to_numpy()
    # Smooth towards the pooled counts so that unseen n-grams are equally likely in every language.
    pooled_counts = counts.sum(axis=0) + 1
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (
        1 - _BACKGROUND_SHARE
    ) * frequencies + _BACKGROUND_SHARE * pooled_counts / pooled_counts.sum()
    return LanguageModel(tuple(languages), np.log(smoothed))


def language_mixture(
    text: Column, model: LanguageModel, penalty: float = 4.0, word_penalty: float = 0.01
) -> Column:
    """Return a struct of the primary language ``lang_pred``, a 0-1 ``score`` and the ``mixture`` by descending share.

    Each additional language must improve the log likelihood by ``penalty`` plus ``word_penalty`` per word. The score
    is the primary language's share, discounted if a language outside the mixture fits the text almost as well. Ties
    are broken alphabetically. Null texts and texts without letters yield ``und``, with score 0 and an empty mixture,
    as do all texts if the model has no languages.
    """
    slice_bytes = 4 * _SLICE_BYTES // max(4, len(model.languages))

    @F.arrow_udf(_RESULT_SCHEMA)
    def mixture(texts: pa.Array) -> pa.Array:
        slices = slice_bounds(texts, slice_bytes)
        return pa.concat_arrays(
            [
                _predict_languages(texts[bounds], model, penalty, word_penalty)
                for bounds in slices
            ]
        )

    return mixture(sanitize_text(text))


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose primary language scores at least ``min_score``. Texts without letters are always dropped.

    If the model has no languages, every text that contains a letter is kept.
    """
    text = F.col(text_column)
    if not model.languages:
        return documents.filter(text.rlike(r"\p{L}"))
    score = language_mixture(text, model)["score"]
    return documents.filter(score >= min_score if min_score > 0 else score > 0)


def _ngram_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each n-gram order and byte position, along with the word offsets.

    Each word is prefixed with a space, and n-grams that extend past its end are padded with spaces.
    """
    data, offsets = flat_bytes(
        pc.binary_join_element_wise(" ", words, " " * _NGRAM_ORDERS, "")
    )
    is_start = np.ones(len(data), bool)
    is_start[offsets[1:, None] - np.arange(1, _NGRAM_ORDERS + 1)] = False
    starts = np.flatnonzero(is_start)
    buckets = np.empty((_NGRAM_ORDERS, len(starts)), np.intp)
    ngrams = np.zeros(len(starts), np.uint32)
    for order in range(_NGRAM_ORDERS):
        ngrams = ngrams << 8 | data[starts + order]
        buckets[order] = ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS
    return buckets, offsets - _NGRAM_ORDERS * np.arange(len(offsets))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in slice_batches(batches, 2 * _SLICE_BYTES):
        for language in batch["lang"].unique():
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], language)),
                keep_digits=False,
            )
            buckets_by_order, offsets = _ngram_buckets(words.distinct)
            weights = np.repeat(
                np.bincount(words.codes).astype(float), np.diff(offsets)
            )
            for buckets in buckets_by_order:
                totals[language.as_py()] += np.bincount(
                    buckets, weights, 1 << _BUCKET_BITS
                )
    for language, counts in totals.items():
        nonzero_buckets = np.flatnonzero(counts)
        columns = [
            pa.repeat(language, len(nonzero_buckets)),
            nonzero_buckets,
            counts[nonzero_buckets].astype(np.int64),
        ]
        yield pa.record_batch(columns, names=["lang", "bucket", "occurrences"])


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float, word_penalty: float
) -> pa.StructArray:
    # The last column represents ``und``, which is predicted only when every language has a zero share.
    labels = pa.array([*model.languages, UNDETERMINED])
    shares = np.zeros((len(texts), len(labels)))
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    words = split_words(pc.if_else(has_letter, texts, ""), keep_digits=False)
    lengths = np.diff(words.offsets)
    if model.languages and (has_words := lengths > 0).any():
        likelihoods = _word_likelihoods(words.distinct, model).take(words.codes, axis=1)
        weights, confidence = _select_mixture(
            likelihoods, lengths[has_words], penalty + word_penalty * lengths[has_words]
        )
        shares[has_words, :-1], scores[has_words] = weights.T, np.minimum(
            weights.max(axis=0) * confidence, 1
        )

    ranking = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, ranking, axis=1)
    nonzero = sorted_shares > 0
    components = pa.StructArray.from_arrays(
        [labels.take(ranking[nonzero]), sorted_shares[nonzero]], ["lang", "share"]
    )
    primary_languages = labels.take(
        np.where(nonzero[:, 0], ranking[:, 0], len(model.languages))
    )
    mixture = list_column(components, lengths_to_offsets(nonzero.sum(axis=1)))
    return pa.StructArray.from_arrays(
        [primary_languages, scores, mixture], ["lang_pred", "score", "mixture"]
    )


def _word_likelihoods(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return likelihoods (languages x words) relative to each word's best language, floored so no outlier dominates."""
    buckets, offsets = _ngram_buckets(words)
    logp = np.stack(
        [
            np.add.reduceat(row[buckets].sum(axis=0), offsets[:-1])
            for row in model.log_probabilities
        ]
    )
    return np.exp(
        np.maximum(
            (logp - logp.max(axis=0)) / _NGRAM_ORDERS,
            np.float32(np.log(_MIN_WORD_LIKELIHOOD)),
        )
    )


def _select_mixture(
    likelihoods: np.ndarray, lengths: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the shares (languages x texts) and the probability that each text's best single language is selected.

    Uses greedy forward selection: start with the best single language, then try the others in order of their shares
    in the full mixture. The full mixture's likelihood serves as an upper bound, so the search stops early once no
    further language can outweigh its penalty.
    """
    single_logp = np.add.reduceat(
        np.log(likelihoods), lengths_to_offsets(lengths)[:-1], axis=1, dtype=float
    )
    best_logp = single_logp.max(axis=0)
    odds = np.exp(single_logp - best_logp)
    shares = np.eye(len(single_logp))[:, single_logp.argmax(axis=0)]
    full_shares, upper_bound = _estimate_shares(
        likelihoods, lengths, np.ones(single_logp.shape, bool)
    )
    active = np.ones(len(lengths), bool)
    for _ in range(len(single_logp) - 1):
        active &= upper_bound - best_logp > penalties
        if not len(indices := np.flatnonzero(active)):
            break
        allowed = shares[:, indices] > 0
        allowed[
            np.where(allowed, -1, full_shares[:, indices]).argmax(axis=0),
            np.arange(len(indices)),
        ] = True
        new_shares, logp = _estimate_shares(
            likelihoods.compress(active.repeat(lengths), 1), lengths[indices], allowed
        )
        active[indices] = accepted = logp - best_logp[indices] > penalties[indices]
        shares[:, indices[accepted]], best_logp[indices[accepted]] = (
            new_shares[:, accepted],
            logp[accepted],
        )
    return shares / shares.sum(axis=0), (odds * (shares > 0)).sum(axis=0) / odds.sum(
        axis=0
    )


def _estimate_shares(
    likelihoods: np.ndarray, lengths: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run EM over each text's ``allowed`` languages and return their shares and the log likelihood."""
    starts = lengths_to_offsets(lengths)[:-1]
    shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(_EM_STEPS):
        responsibilities = shares.repeat(lengths, axis=1)
        responsibilities *= likelihoods
        responsibilities /= responsibilities.sum(axis=0)
        shares = np.add.reduceat(responsibilities, starts, axis=1) / lengths.astype(
            np.float32
        )
        shares = np.maximum(shares, allowed * np.float32(1e-9))
    mixture_likelihoods = (shares.repeat(lengths, axis=1) * likelihoods).sum(axis=0)
    return shares, np.add.reduceat(np.log(mixture_likelihoods), starts, dtype=float)
