"""A text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good text and one on bad. The difference between a text's two
compressed sizes is normalized by its length, and logistic regression maps it to a probability. The
compression ratio is also a feature, since highly repetitive junk compresses well under either one.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from membermix.llm.arrays import sigmoid, to_utf8_bytes
from membermix.llm.corpus import hash_sample, sample_texts, checkpoint_to_storage
from membermix.llm.expressions import text_or_empty

# Texts are compressed in independent segments of this size. Otherwise a long or repetitive text
# would mostly back-reference itself and compress to a similar size under both dictionaries.
SEGMENT_BYTES = 256

# Smoothing constant: a text of this length weights its own features and the class prior equally.
PRIOR_BYTES = 512

_COMPRESSION_LEVEL = 3
_SEGMENTS_PER_TEXT = 8
_MIN_TRAINED_DICTIONARY_BYTES = 1024

# Gaussian priors (L2 regularization) keep the coefficients finite when the classes are separable.
_LOGISTIC_PRIOR_PRECISION = np.array([1e-5, 1e-3, 1e-2, 1e-1])


@dataclass(frozen=True)
class CompressionModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    curve: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def evidence(self, text: Column) -> list[Column]:
        """Return the features: normalized size difference, minimum size and length, plus a bias."""

        @arrow_udf("good double, bad double")
        def compressed_sizes(texts: pa.Array) -> pa.Array:
            dictionaries = self.good_dictionary, self.bad_dictionary
            sizes = [
                _compute_compressed_sizes(to_utf8_bytes(texts), dictionary)
                for dictionary in dictionaries
            ]
            return pa.StructArray.from_arrays(sizes, ["good", "bad"])

        sizes = compressed_sizes(text)
        length = octet_length(text).cast("double")
        raw_features = (
            sizes["bad"] - sizes["good"],
            least(sizes["bad"], sizes["good"]),
            length,
        )
        return [
            *(feature / (length + PRIOR_BYTES) for feature in raw_features),
            lit(1.0),
        ]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` to each row of `docs`: the probability that its full `text` is good quality.

        Null text is treated as empty and scored by the intercept alone. Identical texts get the
        same score regardless of id, and empty input gives empty output. Other columns pass
        through; an existing `score` column is overwritten.
        """
        terms = zip(self.curve, self.evidence(text_or_empty()))
        log_odds = sum(weight * feature for weight, feature in terms)
        return docs.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_compression_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_segments: int = 16_000,
    dictionary_bytes: int = 16_384,
) -> CompressionModel:
    """Fit a model on `docs` using `labels` (`doc_id`, and `label` 1 for good or 0 for bad).

    At most `max_documents` labeled documents are sampled. Half of their distinct texts are split
    into segments, and at most `max_segments` per class train that class's dictionary. The other
    half is held out to calibrate the score.

    Null labels, null ids and labels with no matching document are ignored. If an id has several
    labels, the minimum is used. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    sample = checkpoint_to_storage(
        sample_texts(docs, valid_labels, max_documents)
        .select("label", "text")
        .distinct()
    )
    is_holdout = pmod(xxhash64("text"), lit(2)) == 0
    good_segments, bad_segments = (
        _sample_segments(
            sample.filter(~is_holdout & (col("label") == label)), max_segments
        )
        for label in (1, 0)
    )
    dict_size = min(
        dictionary_bytes,
        *(sum(map(len, segments)) // 4 for segments in (good_segments, bad_segments)),
    )
    model = CompressionModel(
        _train_dictionary(good_segments, dict_size),
        _train_dictionary(bad_segments, dict_size),
    )
    holdout_rows = (
        sample.filter(is_holdout)
        .select("label", *model.evidence(col("text")))
        .collect()
    )
    holdout = np.array(sorted(holdout_rows), float).reshape(-1, 1 + len(model.curve))
    return replace(
        model,
        curve=tuple(_fit_logistic_regression(holdout[:, 1:], holdout[:, 0]).tolist()),
    )


def _sample_segments(docs: DataFrame, limit: int) -> list[bytes]:
    """Sample up to `limit` segments, a few evenly spaced per text so long texts do not dominate."""
    encoded = docs.filter("text <> ''").select(col("text").cast("binary"))
    stride = greatest(
        (F.length("text") / _SEGMENTS_PER_TEXT).cast("int"), lit(SEGMENT_BYTES)
    )
    starts = sequence(lit(1), F.length("text"), stride)
    segments = transform(starts, lambda start: substring("text", start, SEGMENT_BYTES))
    sampled = hash_sample(
        encoded.select(explode(segments).alias("segment")), limit, "segment"
    )
    return [bytes(row.segment) for row in sampled.collect()]


def _train_dictionary(segments: list[bytes], dict_size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to raw content if there is too little text."""
    if dict_size < _MIN_TRAINED_DICTIONARY_BYTES:
        return b"".join(segments)[: 4 * _MIN_TRAINED_DICTIONARY_BYTES]
    return zstandard.train_dictionary(
        dict_size, segments, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compute_compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    ).compress

    def compressed_size(text: bytes) -> int:
        starts = range(0, len(text), SEGMENT_BYTES)
        return sum(
            len(compress(text[start : start + SEGMENT_BYTES])) for start in starts
        )

    return np.array([compressed_size(text) for text in texts], float)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + _LOGISTIC_PRIOR_PRECISION @ weights**2 / 2
        )

    weights, improvement = np.zeros(features.shape[1]), np.inf
    while improvement > 1e-9:
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(
            _LOGISTIC_PRIOR_PRECISION
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - _LOGISTIC_PRIOR_PRECISION * weights
        )
        while (improvement := loss(weights) - loss(weights + step)) < 0:
            step /= 2
        weights += step
    return weights
