"""Score text quality with positive-unlabelled (PU) learning, using trusted texts as positives.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text. Given the class
prior, the loss on negatives can be estimated without negative labels: it is the loss on the corpus
minus the contribution of the positives. The model minimises the non-negative PU risk, which clamps
that estimate at zero (Kiryo et al., 2017). The prior is estimated first, from the upper tail of the
scores, where the corpus resembles the trusted examples (Garg et al., 2021).
"""

import string
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    floor,
    lit,
    sha2,
    unhex,
    xxhash64,
    zip_with,
)

from wardmetrics.llm.batches import (
    combine,
    expand_group_indices,
    map_batches,
    find_run_starts,
    tokenize,
    sanitize_utf8,
)
from wardmetrics.llm.newton import Examples, minimize_risk, spread_examples
from wardmetrics.llm.storage import stored_briefly

SCORE_BINS = 1000
PRIOR_LIMITS = 0.01, 0.99

_BYTE_CLASSES = [string.ascii_uppercase, string.digits, "\n", " ", *string.punctuation]
_CLASS_MEMBERS = np.array(
    [np.isin(range(256), list(chars.encode())) for chars in _BYTE_CLASSES]
)
_REPEAT_LAGS = 1, 2, 3
N_FEATURES = len(_BYTE_CLASSES) + len(_REPEAT_LAGS) + 2


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on all distinct corpus texts and a sample of the trusted texts.

    The sample is hash-based and has at most ``max_examples`` texts. The class prior is estimated
    from all distinct texts in both sets. Training warns if it has not converged after ``steps``
    iterations.
    """

    max_examples: int = 20_000
    steps: int = 600
    penalty: float = 1e-5
    seed: int = 0

    def descend(
        self, risk_fn: Callable, basis: np.ndarray, initial_weights: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimise ``risk_fn`` under these settings."""
        return minimize_risk(risk_fn, basis, initial_weights, self.steps, self.penalty)


def _extract_features(texts: pa.Array) -> pa.Array:
    """Compute language-agnostic character class, repetition and length features, each in [0, 1]."""
    tokens, n_texts = tokenize(texts), len(texts)
    n_bytes = np.diff(tokens.text_starts)
    n_words = np.diff(tokens.bounds)
    bin_indices = np.repeat(np.arange(n_texts) * 256, n_bytes) + tokens.data
    histograms = (
        np.bincount(bin_indices, minlength=n_texts * 256).reshape(n_texts, 256)
        / n_bytes[:, None]
    )

    text_indices = expand_group_indices(n_words)[0]
    hashes = combine(tokens.hashes(), text_indices)
    repeats = [
        text_indices[lag:][hashes[lag:] == hashes[:-lag]] for lag in _REPEAT_LAGS
    ]
    trigram_hashes = combine(combine(hashes[:-2], hashes[1:-1]), hashes[2:])
    order = np.argsort(trigram_hashes)
    repeats.append(
        text_indices[np.delete(order, find_run_starts(trigram_hashes[order]))]
    )
    word_counts = [
        *(np.bincount(indices, minlength=n_texts) for indices in repeats),
        np.ones(n_texts),
    ]

    ratios = np.vstack(
        [_CLASS_MEMBERS @ histograms.T, word_counts / np.maximum(n_words, 1)]
    )
    values = np.sqrt(ratios.T).astype(np.float32).ravel()
    return pa.ListArray.from_arrays(np.arange(n_texts + 1) * N_FEATURES, values)


def text_features(text: Column | str) -> Column:
    """Compute the feature vector from the full text alone. Null is treated as an empty string."""
    return map_batches(_extract_features, sanitize_utf8(text), "array<float>")


@dataclass(frozen=True)
class QualityModel:
    """Linear model weights (intercept last) and the corpus's estimated positive class prior."""

    weights: tuple[float, ...] = (0.0,) * (N_FEATURES + 1)
    prior: float = 0.5

    def score(self, features: Column) -> Column:
        """Return a score in [0, 1], where higher means more similar to the trusted texts."""
        *coefficients, intercept = self.weights
        terms = zip_with(features, lit(coefficients), lambda value, coef: value * coef)
        margin = aggregate(terms, lit(intercept), lambda acc, term: acc + term)
        return 1 / (1 + exp(-margin))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _sigmoid_loss(margins: np.ndarray, order: int) -> np.ndarray:
    """Return the sigmoid loss for the negative class, or its derivative of the given order."""
    scores = _sigmoid(margins)
    if order == 0:
        return scores
    return scores * (1 - scores) * (1 if order == 1 else 1 - 2 * scores)


def _logistic_loss(margins: np.ndarray, order: int) -> np.ndarray:
    """Return the logistic loss for the negative class, or its derivative of the given order."""
    return _sigmoid_loss(margins, order - 1) if order else np.logaddexp(0, margins)


def _contrast_risk(positive: Examples, unlabelled: Examples) -> Callable:
    """Build the logistic risk for separating trusted texts from the unlabelled corpus."""

    def positive_loss(margins: np.ndarray, order: int) -> np.ndarray:
        return (-1) ** order * _logistic_loss(-margins, order)

    return lambda mean_fn: (
        mean_fn(positive, positive_loss),
        mean_fn(unlabelled, _logistic_loss),
    )


def _quality_risk(positive: Examples, unlabelled: Examples, prior: float) -> Callable:
    """Build the PU risk: sigmoid loss on positives (up to a constant) and estimated negative loss."""

    def compute_terms(mean_fn: Callable) -> tuple[np.ndarray, np.ndarray]:
        positive_contribution = prior * mean_fn(positive, _sigmoid_loss)
        return (
            -positive_contribution,
            mean_fn(unlabelled, _sigmoid_loss) - positive_contribution,
        )

    return compute_terms


def _sample_features(df: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    """Collect a deterministic sample of features from the rows with the smallest seeded hashes."""
    hashed = df.withColumn("draw", xxhash64("digest", lit(seed)) / 2.0**64 + 0.5)
    # Prefilter so that each task does not send its own full top-k rows to the driver.
    candidates = hashed.filter(col("draw") * df.count() < 2 * sample_size)
    sampled_rows = (
        candidates.orderBy("draw").limit(sample_size).select("features").collect()
    )
    return np.array([row.features for row in sampled_rows]).reshape(-1, N_FEATURES)


def _standardization_matrix(corpus: Examples) -> np.ndarray:
    """Build the matrix that centres and scales features, smoothed to avoid inflating rare ones."""
    moments = corpus.mean(
        lambda rows: np.append(rows.sum(axis=0), (rows**2).sum(axis=0))
    )
    mean, mean_square = moments.reshape(2, -1)[:, :-1]
    scale = np.sqrt(np.maximum(mean_square - mean**2, 0)) + 0.05
    basis = np.diag(np.append(1 / scale, 1))
    basis[-1, :-1] = -mean / scale
    return basis


def _tail_fractions(df: DataFrame, model: QualityModel) -> tuple[np.ndarray, int]:
    """Return the fraction of rows at or above each score bin, and the total row count."""
    score_bin = floor(model.score(col("features")) * SCORE_BINS)
    counts = np.zeros(SCORE_BINS + 1)
    for bin_idx, count in df.groupBy(score_bin).count().collect():
        counts[bin_idx] = count
    return np.cumsum(counts[::-1])[::-1] / counts.sum(), counts.sum()


def _estimate_class_prior(
    trusted: DataFrame, corpus: DataFrame, contrast_model: QualityModel
) -> float:
    """Estimate the positive class prior as the ratio of corpus to trusted tail fractions.

    The ratio equals the prior above a score threshold that only positives reach. The threshold is
    chosen to minimise the ratio's upper confidence bound.
    """
    trusted_tail, n_trusted = _tail_fractions(trusted, contrast_model)
    corpus_tail, n_corpus = _tail_fractions(corpus, contrast_model)
    trusted_tail, corpus_tail = (
        trusted_tail[trusted_tail > 0],
        corpus_tail[trusted_tail > 0],
    )
    best_idx = np.argmin(
        (corpus_tail + n_trusted**-0.5 + n_corpus**-0.5) / trusted_tail
    )
    return float(np.clip(corpus_tail[best_idx] / trusted_tail[best_idx], *PRIOR_LIMITS))


def fit_quality_model(
    docs: DataFrame, trusted_ids: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a quality model on ``text``, using the documents in ``trusted_ids.doc_id`` as positives.

    The unlabelled set contains all texts, including the trusted ones. Texts are deduplicated, and
    a text is trusted if any of its copies is. Null, duplicate and unknown IDs are tolerated. If no
    text is trusted, the default model is returned, which scores every text 0.5.
    """
    digest = unhex(sha2(sanitize_utf8("text"), 256)).alias("digest")
    features = docs.select("doc_id", digest, "text").select(
        "doc_id", "digest", text_features("text").alias("features")
    )
    with ExitStack() as stack:
        stored_features = stack.enter_context(stored_briefly(features))
        trusted, corpus = (
            stack.enter_context(
                stored_briefly(df.drop("doc_id").dropDuplicates(["digest"]))
            )
            for df in (
                stored_features.join(
                    trusted_ids.select("doc_id"), "doc_id", "left_semi"
                ),
                stored_features,
            )
        )
        sample = _sample_features(trusted, config.max_examples, config.seed)
        if not len(sample):
            return QualityModel()

        positive = Examples([sample])
        unlabelled = stack.enter_context(spread_examples(corpus))
        basis = _standardization_matrix(unlabelled)
        initial_weights = np.zeros(N_FEATURES + 1)
        contrast_weights = config.descend(
            _contrast_risk(positive, unlabelled), basis, initial_weights
        )
        prior = _estimate_class_prior(
            trusted, corpus, QualityModel(tuple((basis @ contrast_weights).tolist()))
        )
        weights = config.descend(
            _quality_risk(positive, unlabelled, prior), basis, contrast_weights
        )
    return QualityModel(tuple((basis @ weights).tolist()), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column computed from the full ``text`` alone, without a shuffle.

    Null text is scored as an empty string, and identical texts get identical scores.
    """
    return docs.withColumn("score", model.score(text_features("text")))
