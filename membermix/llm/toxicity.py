"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation yields confirmed positives but no reliable negatives. The negative risk is therefore
estimated as the risk on unlabelled text minus its toxic component, given by the class prior.
That estimate is kept non-negative, since a negative value indicates overfitting
(Kiryo et al., 2017, "Positive-Unlabeled Learning with Non-Negative Risk Estimator").

The model is linear in binary bag-of-words features, and a text's score is the maximum over its
passages. Long texts therefore neither dilute an insult nor accumulate scattered weak signals.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import fsum
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    min_by,
    sqrt,
    when,
)

from membermix.llm.arrays import flatten_lists, sigmoid, to_utf8_bytes
from membermix.llm.corpus import sample_texts, checkpoint_to_storage
from membermix.llm.expressions import sanitize_utf8
from membermix.llm.shingles import build_shingle_set, word_hashes

_PUNCTUATION_AS_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_NON_ASCII_PUNCTUATION = "\N{NO-BREAK SPACE}¡«»¿–—‘’“”„…"

# Minimum over-representation in toxic texts, in standard deviations, for a word to be a feature.
_MIN_LIKELIHOOD_RATIO_SCORE = 3.2

# Cost of a false negative relative to a false positive.
_FALSE_NEGATIVE_COST = 3.0

# Passage length in words. Consecutive passages overlap by 50%.
PASSAGE_WORDS = 512

_TRAINING_STEPS = 500
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 0.003


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column from 0 to 1, higher when `text` is more likely to be toxic.

        Null or empty text scores the same as text with no vocabulary words. Identical texts get
        the same score regardless of id, and empty input gives empty output. Other columns pass
        through; an existing `score` column is replaced.
        """

        @arrow_udf("double")
        def toxicity_score(texts: pa.Array) -> pa.Array:
            logits = [
                self._worst_passage(_tokenize(text)) for text in texts.to_pylist()
            ]
            return pa.array(sigmoid(np.array(logits, float) + self.bias))

        return docs.withColumn("score", toxicity_score(sanitize_utf8()))

    def _worst_passage(self, words: list[bytes]) -> float:
        vocabulary = self.weights.keys()
        stride = PASSAGE_WORDS // 2
        chunks = [
            vocabulary & words[start : start + stride]
            for start in range(0, len(words), stride)
        ]
        passages = (first | second for first, second in pairwise([*chunks, set()]))
        return max(
            (fsum(map(self.weights.get, passage)) for passage in passages), default=0.0
        )


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_words: int = 1_000,
) -> ToxicityModel:
    """Fit a model on `docs`, given the `confirmed` toxic `doc_id`s and the toxic class `prior`.

    Samples at most `max_confirmed` confirmed documents and `max_unlabelled` from the whole corpus.
    Spark counts their words and selects at most `max_words` features, so the matrix collected to
    the driver is bounded regardless of text length. Rows are deduplicated by id and null ids are
    dropped. With no confirmed text or a prior of zero, every score is zero.
    """
    if not 0 <= prior < 1:
        raise ValueError("the prior must be at least 0 and below 1")

    @arrow_udf("array<string>")
    def distinct_words(texts: pa.Array) -> pa.Array:
        word_lists = [
            list(dict.fromkeys(_tokenize(text))) for text in texts.to_pylist()
        ]
        return pa.array(word_lists, pa.list_(pa.string()))

    @arrow_udf("array<long>")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        sketches = [
            build_shingle_set(word_hashes(text), 5)[:1] for text in to_utf8_bytes(texts)
        ]
        return pa.array(sketches, pa.list_(pa.int64()))

    def sample_with_label(source: DataFrame, size: int, is_toxic: bool) -> DataFrame:
        ids = source.select("doc_id", lit(is_toxic).alias("toxic")).distinct()
        return sample_texts(docs, ids, size)

    texts = sample_with_label(confirmed, max_confirmed, True).union(
        sample_with_label(docs, max_unlabelled, False)
    )
    derived_columns = {
        "sketch": min_shingle_hash("text"),
        "words": distinct_words(sanitize_utf8()),
    }
    sample = checkpoint_to_storage(texts.withColumns(derived_columns).drop("text"))
    if not prior or sample.filter("toxic").isEmpty():
        return ToxicityModel({}, -np.inf)
    # Near-duplicates usually share a sketch. Deduplicate so their words don't all look significant.
    dedup_aggs = bool_or("toxic").alias("toxic"), min_by("words", "doc_id").alias(
        "words"
    )
    deduplicated = checkpoint_to_storage(sample.groupBy("sketch").agg(*dedup_aggs))

    def select_features_and_fit(labelled: DataFrame) -> ToxicityModel:
        words = _select_feature_words(labelled, max_words)
        weights, bias = minimize_nnpu_risk(
            *_build_feature_matrix(sample, words), len(words), prior
        )
        return ToxicityModel(dict(zip(map(str.encode, words), weights.tolist())), bias)

    # Pseudo-labels from a first-pass model are used for feature selection only, not for training.
    scored = select_features_and_fit(deduplicated).score(
        deduplicated.withColumn("text", array_join("words", " "))
    )
    return select_features_and_fit(
        checkpoint_to_storage(
            scored.selectExpr("toxic OR score >= 0.5 AS toxic", "words")
        )
    )


def minimize_nnpu_risk(
    is_toxic: np.ndarray,
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    n_features: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam and return the weights and bias.

    Text `row_indices[i]` contains feature `feature_indices[i]`, and `is_toxic` marks the confirmed
    texts. False negatives use the logistic loss. False positives use the bounded sigmoid loss,
    since that risk is a difference of two estimates; whenever it is negative, the step performs
    gradient ascent on it instead. Weights are constrained to be non-negative, so padding a text
    with harmless words cannot lower its score.
    """
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = ~is_toxic / (~is_toxic).sum() - positive_weights
    feature_noise = np.sqrt(
        np.bincount(feature_indices, negative_weights[row_indices] ** 2, n_features)
    )
    decay = np.append(_WEIGHT_DECAY * feature_noise, 0)
    params = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        score = sigmoid(
            np.bincount(row_indices, params[feature_indices], len(is_toxic))
            + params[-1]
        )
        negative_grad = negative_weights * score * (1 - score)
        positive_grad = _FALSE_NEGATIVE_COST * positive_weights * (score - 1)
        logit_grad = (
            -negative_grad
            if negative_weights @ score < 0
            else negative_grad + positive_grad
        )
        gradient = np.append(
            np.bincount(feature_indices, logit_grad[row_indices], n_features),
            logit_grad.sum(),
        )
        gradient += decay * params
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        params -= _LEARNING_RATE * min(1, 2 * (1 - step / _TRAINING_STEPS)) * direction
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])


def _tokenize(text: str | None) -> list[bytes]:
    lowered = (text or "").lower()
    for char in _NON_ASCII_PUNCTUATION:
        lowered = lowered.replace(char, " ")
    return lowered.encode().translate(_PUNCTUATION_AS_SPACE).split()


def _select_feature_words(labelled: DataFrame, limit: int) -> list[str]:
    """Return the words most over-represented in `toxic` texts, by a likelihood-ratio test."""
    n_toxic, n_texts = labelled.agg(count_if("toxic"), count("*")).first()
    doc_freq = count("*")
    observed = count_if("toxic") - 0.5
    expected = doc_freq * n_toxic / (n_texts + 1)
    non_toxic_term = (doc_freq - observed) * log(
        (doc_freq - observed) / (doc_freq - expected)
    )
    lr_score = when(
        observed > expected,
        sqrt(2 * F.abs(observed * log(observed / expected) + non_toxic_term)),
    )
    by_word = labelled.select("toxic", explode("words").alias("word")).groupBy("word")
    significant = by_word.agg(lr_score.alias("evidence")).filter(
        col("evidence") >= _MIN_LIKELIHOOD_RATIO_SCORE
    )
    return [
        row.word for row in significant.orderBy(desc("evidence"), "word").take(limit)
    ]


def _build_feature_matrix(
    sample: DataFrame, vocabulary: list[str]
) -> tuple[np.ndarray, ...]:
    @arrow_udf("array<int>")
    def encode_words(word_lists: pa.Array) -> pa.Array:
        word_to_index = {word: index for index, word in enumerate(vocabulary)}
        encoded = [
            sorted(map(word_to_index.get, word_to_index.keys() & words))
            for words in word_lists.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.int32()))

    table = sample.select(
        "toxic", "doc_id", encode_words("words").alias("features")
    ).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    feature_indices, row_indices = flatten_lists(table["features"])
    return table["toxic"].to_numpy(), row_indices, feature_indices
