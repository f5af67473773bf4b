"""Score toxicity using an SVM with a subsequence string kernel, approximated with Nyström landmarks.

A single insult makes a sentence toxic, so a sentence's margin is the maximum over its spans. Training alternates
between selecting each labelled sentence's top-scoring span and fitting the SVM to those spans, as in the
multiple-instance SVM of Andrews, Tsochantaridis and Hofmann. A full text is much more prone to false positives,
so its margin also accounts for the second-highest span margin and the text length.

Model size is bounded. Scoring is a single pass with no shuffle and evaluates each distinct word once per task.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.arrays import (
    SLICE_BYTES,
    ArrayMemoizer,
    concat_ranges,
    run_offsets,
    slice_batches,
)
from runlens.llm.labelled import sample_labelled_documents
from runlens.llm.spans import (
    MAX_SPAN,
    ends_sentence,
    normalize_words,
    split_raw_words,
    extract_spans,
)
from runlens.llm.string_kernel import KernelSum, Landmarks, SubsequenceKernel
from runlens.llm.words import sanitize_utf8

# This bias puts a span that is not similar to any landmark on the clean side of the margin.
_BIAS = -1.0
_ALTERNATIONS = 3
# Maximum number of hard negatives (top-scoring spans of clean sentences) added to the training set per iteration.
_NEW_CLEAN_SPANS = 2000
_MISSPELT_SPANS = 100
_STEM_LENGTHS = (4, 5, 6, 8, MAX_SPAN)
_NEWTON_STEPS = 30
_SHORT_TEXT_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model: ``support`` scores spans, and ``weights`` map a text's ``_calibration_features`` to log-odds."""

    support: KernelSum | None
    weights: np.ndarray
    intercept: float = 0.0

    def scores(self, texts: pa.Array, margin_cache: ArrayMemoizer) -> np.ndarray:
        """Return the toxicity score of each text."""
        raw_words, offsets = split_raw_words(texts)
        words = raw_words.dictionary_encode()
        margins = margin_cache.apply(
            self._word_margins, normalize_words(words.dictionary)
        ).take(words.indices)
        log_odds = (
            _calibration_features(margins.to_numpy(), offsets) @ self.weights
            + self.intercept
        )
        return np.exp(-np.logaddexp(0.0, -log_odds))

    def _word_margins(self, words: pa.Array) -> pa.Array:
        spans, offsets = extract_spans(words)
        span_scores = self.support(spans) if self.support else np.zeros(len(spans))
        return pa.array(_group_maxima(span_scores, offsets, 0.0) + _BIAS)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    rows_per_class: int = 2000,
    max_chars: int = 10_000,
    landmarks: int = 512,
    cost: float = 10.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train a model from ``labels``, where ``label_col`` is 1 for a toxic ``doc_id`` and 0 for a clean one.

    Texts may be single sentences or whole documents. All sentences of a clean text are labelled clean, while only
    the top-scoring sentences of a toxic text are labelled toxic. The training sample has at most ``rows_per_class``
    texts per class and excludes texts longer than ``max_chars`` characters. ``cost`` trades off errors against
    margin width. If either class has no words, the model predicts the smoothed fraction of toxic labels for every
    text, which is 1/3 when there are no labels.
    """
    sample = sample_labelled_documents(
        docs, labels, label_col, rows_per_class
    ).withColumn("text", sanitize_utf8("text"))
    table = sample.filter(F.length("text") <= max_chars).toArrow().sort_by("doc_id")
    return _fit(
        table["text"].combine_chunks(),
        table["label"].to_numpy().astype(bool),
        landmarks,
        cost,
        kernel,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``toxicity`` column that scores each row's full ``text`` from 0 to 1.

    The score depends only on the text, so duplicate rows get the same score. A null text, or one without words,
    is scored like a word that is not similar to any landmark.
    """

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margin_cache = ArrayMemoizer()
        return (
            pa.array(model.scores(texts, margin_cache))
            for texts in slice_batches(batches, size=2 * SLICE_BYTES)
        )

    return docs.withColumn("toxicity", score_batches(sanitize_utf8("text")))


def _fit(
    texts: pa.Array,
    is_toxic: np.ndarray,
    landmarks: int,
    cost: float,
    kernel: SubsequenceKernel,
) -> ToxicityModel:
    sentences = _Sentences(texts, is_toxic)
    if len(np.unique(sentences.from_toxic)) < 2:
        return ToxicityModel(
            None,
            np.zeros(3),
            float(np.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 2))),
        )

    margins = sentences.suspicion()
    toxic_ids, toxic_counts = sentences.toxic_spans(margins)
    typo_spans, typo_weights = _augment_with_typos(
        sentences.spans.take(toxic_ids).to_pylist(), toxic_counts
    )
    positives = pa.concat_arrays([sentences.spans.take(toxic_ids), typo_spans])
    clean_ids = np.empty(0, np.int64)
    for _ in range(_ALTERNATIONS):
        hard_negatives = sentences.clean_spans(margins)
        clean_ids = np.union1d(
            clean_ids,
            hard_negatives[~np.isin(hard_negatives, clean_ids)][:_NEW_CLEAN_SPANS],
        )
        top_toxic_ids = toxic_ids[: max(landmarks // 2, 1)]
        basis = Landmarks(
            kernel,
            sentences.spans.take(
                np.union1d(
                    top_toxic_ids, hard_negatives[: landmarks - len(top_toxic_ids)]
                )
            ),
        )
        features = basis.embed(
            pa.concat_arrays([positives, sentences.spans.take(clean_ids)])
        )
        labels = np.append(np.ones(len(positives)), -np.ones(len(clean_ids)))
        costs = cost * np.sqrt(
            np.concatenate(
                [toxic_counts, typo_weights, sentences.clean_texts[clean_ids]]
            )
        )
        support = basis.linear_function(_fit_svm(features, labels, costs))
        margins = support(sentences.spans) + _BIAS
    return ToxicityModel(
        support,
        _calibrate(_calibration_features(*sentences.by_text(margins)), is_toxic),
    )


def _augment_with_typos(
    spans: list[str], counts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return variants of the most frequent toxic spans with an inserted or doubled letter, and their sample weights."""
    rng, variants, weights = random.Random(0), [], []
    alphabet = sorted(set("".join(spans)))
    for span, count in zip(spans[:_MISSPELT_SPANS], counts.tolist(), strict=False):
        positions = range(1, len(span)) if count > 1 and len(span) > 3 else ()
        for pos in positions:
            variants += (
                span[:pos] + letter + span[pos:]
                for letter in (rng.choice(alphabet), span[pos])
            )
            weights += [count / len(span) ** 2] * 2
    return pa.array(variants, pa.string()), np.array(weights)


class _Sentences:
    """The sentences of the training texts, each encoded as indices into the ``spans`` vocabulary."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        raw_words, offsets = split_raw_words(texts)
        words = raw_words.dictionary_encode()
        word_ids = words.indices.to_numpy()
        normalized_words = normalize_words(words.dictionary)
        all_spans, span_offsets = extract_spans(normalized_words)
        spans = all_spans.dictionary_encode()
        span_counts = (
            np.diff(span_offsets) * (pc.binary_length(normalized_words).to_numpy() > 0)
        )[word_ids]
        is_sentence_end = ends_sentence(words.dictionary)[word_ids]

        self.spans = spans.dictionary
        self._is_toxic = is_toxic
        self._members = spans.indices.to_numpy()[
            concat_ranges(span_offsets[word_ids], span_counts)
        ]
        self._texts = np.repeat(
            np.repeat(np.arange(len(is_toxic)), np.diff(offsets)), span_counts
        )
        self._bounds = run_offsets(
            np.repeat(np.cumsum(is_sentence_end) - is_sentence_end, span_counts)
        )
        self.from_toxic = is_toxic[self._texts[self._bounds[:-1]]]
        self._holders, self._held = _distinct_pairs(
            self._texts, self._members, len(self.spans)
        )
        self.clean_texts = np.bincount(
            self._held, ~is_toxic[self._holders], len(self.spans)
        )

    def suspicion(self) -> np.ndarray:
        """Score each span by the log-likelihood ratio of the association between its prefixes and toxic texts."""
        prior = self._is_toxic.mean()
        scores = np.zeros(len(self.spans))
        for length in _STEM_LENGTHS:
            stems = (
                pc.utf8_slice_codeunits(self.spans, 0, length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            text_ids, stem_ids = _distinct_pairs(
                self._holders, stems[self._held], len(stems)
            )
            n_toxic = np.bincount(stem_ids, self._is_toxic[text_ids], len(stems))
            n_total = np.bincount(stem_ids, None, len(stems))
            toxic_rate = (n_toxic + prior) / (n_total + 1)
            llr = n_toxic * np.log(toxic_rate / prior) + (n_total - n_toxic) * np.log(
                (1 - toxic_rate) / (1 - prior)
            )
            # Require a minimum effect size: a common word can be significant yet too weak to explain the label.
            scores = np.maximum(
                scores, np.where(2 * n_toxic > (1 + prior) * n_total, llr, 0)[stems]
            )
        return scores

    def toxic_spans(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-scoring span ids of the sentences labelled toxic and their counts, most frequent first.

        A toxic text's label applies to its top-scoring sentence and to any others that score too high to be chance.
        """
        top_spans = self._worst_spans(scores)
        text_ids = self._texts[self._bounds[:-1]]
        text_max_scores = _group_maxima(*self.by_text(scores), 0.0)[text_ids]
        is_labelled = scores[top_spans] >= np.maximum(
            np.log(len(self.spans)), text_max_scores / 4
        )
        top_sentences = np.flatnonzero(scores[top_spans] == text_max_scores)
        is_labelled[
            top_sentences[np.unique(text_ids[top_sentences], return_index=True)[1]]
        ] = True
        span_ids, counts = np.unique(
            top_spans[self.from_toxic & is_labelled], return_counts=True
        )
        order = np.argsort(-counts, kind="stable")
        return span_ids[order], counts[order]

    def clean_spans(self, scores: np.ndarray) -> np.ndarray:
        """Return the distinct top-scoring span ids of the clean sentences, sorted by descending score."""
        top_spans = np.unique(self._worst_spans(scores)[~self.from_toxic])
        return top_spans[np.argsort(-scores[top_spans], kind="stable")]

    def by_text(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of span scores for all texts and the offsets of each text."""
        return scores[self._members], np.searchsorted(
            self._texts, np.arange(len(self._is_toxic) + 1)
        )

    def _worst_spans(self, scores: np.ndarray) -> np.ndarray:
        order = np.argsort(scores, kind="stable")
        return order[
            np.maximum.reduceat(np.argsort(order)[self._members], self._bounds[:-1])
        ]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray, radix: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(first * radix + second)
    return np.divmod(pairs[run_offsets(pairs)[:-1]], radix)


def _fit_svm(features: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Minimize the L2-regularized squared hinge loss using Newton steps on the examples within the margin."""
    active = np.ones(len(labels), bool)
    for _ in range(_NEWTON_STEPS):
        scaled = features[active] * np.sqrt(costs[active, None])
        targets = (labels[active] - _BIAS) * np.sqrt(costs[active])
        weights = np.linalg.solve(
            scaled.T @ scaled + np.eye(features.shape[1]), scaled.T @ targets
        )
        within_margin = labels * (features @ weights + _BIAS) < 1
        if np.array_equal(within_margin, active):
            break
        active = within_margin
    return weights


def _calibration_features(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's highest margin, second-highest margin relative to a neutral word, and length scaled to 0-1."""
    max_margins = _group_maxima(margins, offsets, _BIAS)
    lower_margins = np.where(
        margins < np.repeat(max_margins, np.diff(offsets)), margins, _BIAS
    )
    scaled_lengths = np.diff(offsets) / (np.diff(offsets) + _SHORT_TEXT_WORDS)
    return np.column_stack(
        [
            max_margins,
            _group_maxima(lower_margins, offsets, _BIAS) - _BIAS,
            scaled_lengths,
        ]
    )


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Grid-search the weights for minimum log loss. Length must not outweigh a span well beyond the margin."""
    signed_features = np.where(is_toxic[:, None], -features, features)
    grid = product(np.geomspace(1, 8, 7), np.linspace(0, 1, 5), np.linspace(0, 1.5, 7))
    candidates = (
        slope * np.array([1, second_weight, -length_penalty])
        for slope, second_weight, length_penalty in grid
    )
    return min(
        candidates,
        key=lambda weights: np.logaddexp(0.0, signed_features @ weights).sum(),
    )


def _group_maxima(
    values: np.ndarray, offsets: np.ndarray, default: float
) -> np.ndarray:
    maxima = np.full(len(offsets) - 1, default)
    is_nonempty = np.diff(offsets) > 0
    maxima[is_nonempty] = np.maximum.reduceat(values, offsets[:-1][is_nonempty])
    return maxima
