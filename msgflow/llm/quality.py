"""Document quality grading by ordinal regression on hashed text features.

A single weight vector scores each text, and ordered thresholds split the scores into grades:
``P(grade >= k) = sigmoid(score - thresholds[k - 1])``. This keeps the grade probabilities
consistent, so documents can be filtered on the expected grade or on any tail probability.
"""

import string
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from msgflow.llm import arrays
from msgflow.llm.documents import nest_rows, unnest_rows, expand_struct
from msgflow.llm.tasks import map_texts

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 48 << 20

_BUCKET_BITS = 20
_BUCKETS = 1 << _BUCKET_BITS
_FEATURE_BATCH_SIZE = 1 << 20

# The first buckets are reserved for word shapes; the rest hold hashed words and stems.
_SHAPE_BUCKETS = 1 << 16

# Word prefixes approximate stems in any language that inflects with suffixes.
_STEM_LENGTHS = (4, 5)

# Feature selection keeps the buckets most associated with the grade; more ratings allow more.
_MIN_WEIGHTS = 1000
_RATINGS_PER_WEIGHT = 16

# Maps each byte to its character class for word shapes. Each punctuation mark is its own class.
_CHAR_CLASSES = np.arange(256)
_CHAR_CLASSES[list(string.ascii_lowercase.encode()) + list(range(128, 256))] = ord("a")
_CHAR_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_CHAR_CLASSES[list(string.digits.encode())] = ord("0")


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row."""

    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray


def extract_features(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> SparseFeatures:
    """Extract word, stem and shape features as square roots of length-normalized counts.

    Words are lowercased and stripped of surrounding punctuation. Stems let ratings generalize
    across inflected forms. A word's shape encodes the classes of its first, middle and last byte,
    and whether it repeats the previous word. ``bucket_mask`` selects the buckets to count.
    """
    words = arrays.split_words(texts)
    cells = []
    for rows, buckets in _iter_feature_occurrences(words):
        selected = slice(None) if bucket_mask is None else bucket_mask[buckets]
        cells.append((rows[selected] << _BUCKET_BITS) | buckets[selected])
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    rows = cells >> _BUCKET_BITS
    return SparseFeatures(
        rows, cells & (_BUCKETS - 1), np.sqrt(counts / np.diff(words.offsets)[rows])
    )


def _iter_feature_occurrences(
    words: arrays.Words,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and buckets of all occurrences, one feature type at a time."""
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = arrays.offsets_to_row_ids(words.offsets)

    normalized = pc.ascii_trim(
        pc.utf8_lower(encoded.dictionary.view(pa.string())), string.punctuation
    )
    yield rows, _hash_to_buckets(normalized, kind=0)[codes]
    lengths = pc.utf8_length(normalized).to_numpy()[codes]
    for stem_length in _STEM_LENGTHS:
        stems = _hash_to_buckets(
            pc.utf8_slice_codeunits(normalized, 0, stem_length), kind=stem_length
        )
        yield rows[lengths >= stem_length], stems[codes[lengths >= stem_length]]

    data, offsets = arrays.unpack_strings(encoded.dictionary)
    starts, ends = offsets[:-1], offsets[1:]
    first, middle, last = (
        _CHAR_CLASSES[data[pos]] for pos in (starts, (starts + ends) // 2, ends - 1)
    )
    shape_hashes = arrays.splitmix64((first << 16) | (middle << 8) | last)
    shapes = (shape_hashes % (_SHAPE_BUCKETS // 2) * 2).astype(np.int64)[codes]
    shapes[1:] += (codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1])
    yield rows, shapes


def _hash_to_buckets(tokens: pa.Array, kind: int) -> np.ndarray:
    hashes = arrays.hash_strings(tokens) + np.uint64(kind)
    return (hashes % (_BUCKETS - _SHAPE_BUCKETS) + _SHAPE_BUCKETS).astype(np.int64)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class OrdinalModel(NamedTuple):
    """A weight for each feature bucket, and one ascending threshold for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return each text's tail probabilities ``P(grade >= k)`` for k = 1, 2, and so on."""
        rows, buckets, values = extract_features(texts, self.weights != 0)
        scores = np.bincount(rows, self.weights[buckets] * values, len(texts))
        return _sigmoid(scores[:, None] - self.thresholds)


def flags_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert the ``quality`` and ``toxic`` flags to a ``grade`` from 0 to 2.

    Low quality and toxicity each subtract 1 from 2. The grade is null if either flag is null.
    """
    return labels.select("doc_id", (col("quality") + 1 - col("toxic")).alias("grade"))


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    top_grade: int = 2,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    l2_penalty: float = 0.05,
) -> OrdinalModel:
    """Fit an ordinal model to ``ratings`` (``doc_id``, ``grade`` from 0 to ``top_grade``).

    Training uses a hash-based sample of untruncated rated documents, limited to ``max_rows`` rows
    and ``max_bytes`` of text in total. Ratings that are null, out of range or for unknown documents
    are ignored. If a document has several ratings, the lowest is used. With no usable ratings,
    the model assigns every text the top grade.
    """
    grades = (
        ratings.where(col("grade").between(0, top_grade))
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
    )
    texts = docs.select("doc_id", "text", xxhash64("doc_id", "text").alias("lot"))
    size = coalesce(octet_length("text"), lit(0)).alias("size")
    rated = texts.select("doc_id", "lot", size).distinct().join(grades, "doc_id")
    candidates = (
        rated.where(col("size") <= max_bytes).orderBy("lot").limit(max_rows).toArrow()
    )
    num_samples = sum(
        total <= max_bytes for total in accumulate(candidates["size"].to_pylist())
    )
    if not num_samples:
        return OrdinalModel(np.zeros(_BUCKETS), np.full(top_grade, -np.inf))

    def featurize_batch(batch: pa.Array) -> pa.Array:
        rows, buckets, values = extract_features(batch)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        return arrays.to_struct_array(
            buckets=arrays.to_list_array(buckets.astype(np.int32), offsets),
            values=arrays.to_list_array(values.astype(np.float32), offsets),
        )

    sample_grades = docs.sparkSession.createDataFrame(
        candidates[:num_samples].select(["lot", "grade"])
    )
    features = map_texts(
        featurize_batch, "buckets array<int>, values array<float>"
    ).alias("features")
    sample = (
        texts.join(broadcast(sample_grades), "lot")
        .dropDuplicates(["lot"])
        .select("lot", "grade", features)
        .select("lot", "grade", "features.*")
        .toArrow()
        .sort_by("lot")
    )
    rows = np.arange(len(sample), dtype=np.int32).repeat(
        pc.list_value_length(sample["buckets"])
    )
    buckets, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("buckets", "values")
    )
    return _fit(
        SparseFeatures(rows, buckets, values),
        sample["grade"].to_numpy(),
        top_grade,
        l2_penalty,
    )


def _feature_relevance(features: SparseFeatures, grades: np.ndarray) -> np.ndarray:
    """Return each bucket's absolute univariate regression slope, soft-thresholded to remove noise.

    Features are scaled by this value so that regularization does not suppress rare but
    informative words.
    """
    standardized = (grades - grades.mean()) / (grades.std() or 1.0)
    sum_products, sum_squares = np.zeros((2, _BUCKETS))
    for start in range(0, len(features.rows), _FEATURE_BATCH_SIZE):
        rows, buckets, values = (
            field[start : start + _FEATURE_BATCH_SIZE] for field in features
        )
        sum_products += np.bincount(buckets, values * standardized[rows], _BUCKETS)
        sum_squares += np.bincount(buckets, values**2, _BUCKETS)
    std_error = np.sqrt(sum_squares + 1e-12)
    z_scores = np.abs(sum_products) / std_error
    cutoff = np.sort(z_scores)[-(_MIN_WEIGHTS + len(grades) // _RATINGS_PER_WEIGHT) :][
        0
    ]
    return np.maximum(z_scores - cutoff, 0) / std_error


def _fit(
    features: SparseFeatures, grades: np.ndarray, top_grade: int, l2_penalty: float
) -> OrdinalModel:
    """Maximize the L2-penalized log-likelihood.

    Thresholds are parameterized as the first value plus log gaps, which keeps them ordered.
    """
    relevance = _feature_relevance(features, grades)
    rows, buckets, values = (
        field[(relevance > 0)[features.buckets]] for field in features
    )
    active_buckets, columns = np.unique(buckets, return_inverse=True)
    values = values * relevance[buckets]

    def to_thresholds(threshold_params: np.ndarray) -> np.ndarray:
        return np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        threshold_params = params[:top_grade]
        weights = params[top_grade:]
        scores = np.bincount(rows, weights[columns] * values, len(grades))
        edges = np.array([-np.inf, *to_thresholds(threshold_params), np.inf])
        below = edges[grades] - scores
        above = scores - edges[grades + 1]
        # P(grade) = sigmoid(-below) * sigmoid(-above) * (1 - exp(-gap)) avoids catastrophic cancellation.
        gap_factor = -np.expm1(-np.diff(edges))[grades]
        log_loss = np.logaddexp(0, below) + np.logaddexp(0, above) - np.log(gap_factor)
        grad_lower = _sigmoid(below) + 1 / gap_factor - 1
        grad_upper = 1 - 1 / gap_factor - _sigmoid(above)
        grad_edges = np.bincount(grades, grad_lower, len(edges))
        grad_edges += np.bincount(grades + 1, grad_upper, len(edges))
        grad_threshold_params = grad_edges[-2:0:-1].cumsum()[::-1] * [
            1,
            *np.exp(threshold_params[1:]),
        ]
        grad_weights = -np.bincount(
            columns, (grad_lower + grad_upper)[rows] * values, len(active_buckets)
        )
        gradient = (
            np.concatenate([grad_threshold_params, grad_weights]) + l2_penalty * params
        )
        return log_loss.sum() + l2_penalty / 2 * params @ params, gradient

    best_params = _minimize_lbfgs(
        compute_loss_and_gradient, np.zeros(top_grade + len(active_buckets))
    )
    weights = np.zeros(_BUCKETS)
    weights[active_buckets] = best_params[top_grade:] * relevance[active_buckets]
    return OrdinalModel(weights, to_thresholds(best_params[:top_grade]))


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    history_size: int = 10,
) -> np.ndarray:
    """Minimize ``loss_fn`` with L-BFGS, stopping when the relative improvement is negligible."""
    loss, gradient = loss_fn(params)
    history = []
    while True:
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )

        step = direction / max(np.abs(direction).max(), 1.0)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if loss - trial[0] <= 1e-6 * loss:
            return params + step
        grad_delta = trial[1] - gradient
        if step @ grad_delta > 0:
            history = [*history[1 - history_size :], (step, grad_delta)]
        params, (loss, gradient) = params + step, trial


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 2,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or overwrite the columns ``expected_grade``, ``tail_probability`` and ``kept``.

    The tail probability is ``P(grade >= min_grade)``, and ``kept`` is true when it is at least
    ``min_probability``. Each row is graded independently on its full text, without a shuffle.
    A text that is null or has no words scores 0, so its grade depends only on the thresholds.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def grade_batch(texts: pa.Array) -> pa.Array:
        tail_probs = broadcast_model.value.tails(texts)
        pass_prob = tail_probs[:, min_grade - 1]
        return arrays.to_struct_array(
            expected_grade=tail_probs.sum(axis=1),
            tail_probability=pass_prob,
            kept=pass_prob >= min_probability,
        )

    result_schema = "expected_grade double, tail_probability double, kept boolean"
    return expand_struct(docs, map_texts(grade_batch, result_schema))


def drop_low_grades(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 2,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the input rows that :func:`grade_documents` marks as ``kept``, unchanged."""
    graded = grade_documents(
        nest_rows(docs, col("text")), model, min_grade, min_probability
    )
    return unnest_rows(graded.where("kept"))
