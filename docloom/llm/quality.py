"""Weakly supervised text quality classification, with no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates their accuracies
from their agreement (Dawid and Skene, 1979), which turns the votes into soft labels. The soft labels train a logistic
regression on hashed features, which can also score documents that the heuristics abstain on.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, sha2, struct, unhex, xxhash64

from docloom.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    expand_ranges,
    find_run_starts,
    small_batches,
    sum_segments,
    unpack_binary,
    with_text_columns,
)
from docloom.llm.corpus import text_or_empty
from docloom.llm.words import HASH_MULTIPLIER, Words, hash_ngrams
from docloom.operators.joins import anti_join_keys
from docloom.operators.sizing import repartition_small_input
from docloom.scratch import materialize

ABSTAIN, GOOD, JUNK = 0, 1, 2

# The most common function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for was on with as by be at this are from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les en un du une que est pour qui dans par pas sur "
    "el y los del se las por para con no una su al lo"
).split()

PLAIN_WORD = r"""^[("'«“„‘¿¡]?\pL[\pL\pM'’-]*[.,;:!?]?[)"'»”“’]?[.,;:]?$"""
MARKUP = r"[#$%&*<=>\\^_{|}~]|[!?]{2}"


class LabellingFunction(NamedTuple):
    """A heuristic that votes when a signal reaches the ``good`` or ``junk`` threshold, and abstains in between.

    It never votes junk on a text with fewer than ``least_words`` words, where the signal is mostly noise.
    """

    signal: str
    good: float
    junk: float
    least_words: int

    def vote(self, signals: dict[str, np.ndarray], n_words: np.ndarray) -> np.ndarray:
        junk_score = (signals[self.signal] - self.good) / (self.junk - self.good)
        return np.select(
            [junk_score <= 0, (junk_score >= 1) & (n_words >= self.least_words)],
            [GOOD, JUNK],
            ABSTAIN,
        )


# Each signal is a fraction of the word count, except variety, which is distinct words / sqrt(word count).
LABELLING_FUNCTIONS = (
    LabellingFunction("markup", good=0.1, junk=0.3, least_words=4),
    LabellingFunction("plain", good=0.8, junk=0.6, least_words=20),
    LabellingFunction("letterless", good=0.1, junk=0.3, least_words=20),
    LabellingFunction("capitals", good=0.2, junk=0.5, least_words=8),
    LabellingFunction("function_words", good=0.15, junk=0.05, least_words=40),
    LabellingFunction("stutter", good=0.1, junk=0.3, least_words=8),
    LabellingFunction("repeated_phrases", good=0.3, junk=0.6, least_words=20),
    LabellingFunction("variety", good=4.0, junk=2.5, least_words=20),
)

# Label model priors and their weight as a pseudo-count of documents. They assume that most documents are good,
# and that a labelling function almost always accepts good documents but detects only some kinds of junk.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACIES = (0.99, 0.4)
PRIOR_WEIGHT = 10

FEATURE_BITS = 12
FEATURE_DTYPE = np.dtype([("index", "<u2"), ("value", "<f2")])

# Hyperparameters for stochastic gradient descent with momentum.
STEPS = 1000
STEP_DOCUMENTS = 64
STEP_SIZE = 2.0
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-5

# A random code for each non-letter ASCII character. Summed over a word, they encode its shape regardless of letters.
IS_NON_LETTER = [byte < 128 and not chr(byte).isalpha() for byte in range(256)]
NON_LETTER_CODES = np.random.default_rng(0).integers(1 << 40, size=256) * IS_NON_LETTER


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class TextFeatures:
    """Extracts labelling function votes and classifier features from a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = Words.of(texts, lower=False)
        self._hashes = words.hashes()
        self._owners = words.owners()
        self._is_upper = pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)
        # Salt each hash with its text index so that words or phrases shared across texts do not count as repeats.
        self._marked = (
            self._hashes[words.indices] + self._owners.view(np.uint64) * HASH_MULTIPLIER
        )
        self._stutters, self._repeats = np.zeros((2, len(self._marked)), bool)
        self._stutters[1:] = self._marked[1:] == self._marked[:-1]
        self._repeats[2:] = pd.Index(hash_ngrams(self._marked, 3)).duplicated()

    def _mean(self, values: np.ndarray) -> np.ndarray:
        return sum_segments(values, self.words.offsets, np.float64) / np.maximum(
            self.words.lengths, 1
        )

    def votes(self) -> np.ndarray:
        """Return the (texts, labelling functions) vote matrix. All functions abstain on a text without words."""
        vocabulary = self.words.distinct
        n_words = self.words.lengths

        def word_fraction(mask: pa.Array) -> np.ndarray:
            return self._mean(np.asarray(mask)[self.words.indices])

        signals = {
            "markup": word_fraction(pc.match_substring_regex(vocabulary, MARKUP)),
            "plain": word_fraction(pc.match_substring_regex(vocabulary, PLAIN_WORD)),
            "letterless": 1
            - word_fraction(pc.match_substring_regex(vocabulary, r"\pL")),
            "capitals": word_fraction(self._is_upper),
            "function_words": word_fraction(
                pc.is_in(vocabulary, pa.array(FUNCTION_WORDS))
            ),
            "stutter": self._mean(self._stutters),
            "repeated_phrases": self._mean(self._repeats),
            "variety": self._mean(~pd.Index(self._marked).duplicated())
            * np.sqrt(n_words),
        }
        votes = np.column_stack(
            [
                labelling_fn.vote(signals, n_words)
                for labelling_fn in LABELLING_FUNCTIONS
            ]
        )
        return np.where(n_words[:, None] > 0, votes, ABSTAIN).astype(np.uint8)

    def _features(self) -> list[np.ndarray]:
        """Return three hashed features per word: identity, shape (non-letters and case) and repetition type."""

        def hash_to_index(codes: np.ndarray) -> np.ndarray:
            return (
                codes.astype(np.uint64) * HASH_MULTIPLIER
                >> np.uint64(64 - FEATURE_BITS)
            ).astype(np.intp)

        data, offsets = unpack_binary(self.words.distinct)
        shapes = sum_segments(NON_LETTER_CODES[data], offsets) + self._is_upper + 4
        word_features = [
            hash_to_index(codes)[self.words.indices] for codes in (self._hashes, shapes)
        ]
        return [
            *word_features,
            hash_to_index(np.arange(3))[np.where(self._stutters, 2, self._repeats)],
        ]

    def feature_vectors(self) -> pa.Array:
        """Return each text's feature counts, divided by its word count, as packed ``FEATURE_DTYPE`` records."""
        keys = np.sort(
            np.concatenate(
                [self._owners << FEATURE_BITS | indices for indices in self._features()]
            )
        )
        run_starts = find_run_starts(keys)
        text_indices = keys[run_starts] >> FEATURE_BITS
        features = np.empty(len(run_starts), FEATURE_DTYPE)
        features["index"] = keys[run_starts] & ((1 << FEATURE_BITS) - 1)
        features["value"] = (
            np.diff(run_starts, append=len(keys)) / self.words.lengths[text_indices]
        )
        return pack_binary(
            features.view(np.uint32),
            lengths_to_offsets(
                np.bincount(text_indices, minlength=len(self.words.lengths))
            ),
        )

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature vector with ``weights``."""
        return self._mean(sum(weights[indices] for indices in self._features()))


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each labelling function's accuracy on good and on junk documents."""

    good_share: float
    right_on_good: np.ndarray
    right_on_junk: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 100
    ) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct vote patterns in ``votes``, weighted by ``counts``.

        Each labelling function is constrained to be no worse than chance, which prevents label switching.
        """

        def smoothed_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + PRIOR_WEIGHT * prior) / (trials + PRIOR_WEIGHT)

        model = cls(
            PRIOR_GOOD_SHARE,
            *(np.full(votes.shape[1], accuracy) for accuracy in PRIOR_ACCURACIES)
        )
        for _ in range(iterations):
            n_good = counts * model.posterior(votes)
            n_junk = counts - n_good
            good_acc = smoothed_rate(
                n_good @ (votes == GOOD),
                n_good @ (votes != ABSTAIN),
                PRIOR_ACCURACIES[0],
            )
            junk_acc = smoothed_rate(
                n_junk @ (votes == JUNK),
                n_junk @ (votes != ABSTAIN),
                PRIOR_ACCURACIES[1],
            )
            model = cls(
                smoothed_rate(n_good.sum(), counts.sum(), PRIOR_GOOD_SHARE),
                good_acc,
                np.maximum(junk_acc, 1 - good_acc),
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        good_evidence = (votes == GOOD) @ np.log(
            self.right_on_good / (1 - self.right_on_junk)
        )
        junk_evidence = (votes == JUNK) @ np.log(
            self.right_on_junk / (1 - self.right_on_good)
        )
        return _sigmoid(
            math.log(self.good_share / (1 - self.good_share))
            + good_evidence
            - junk_evidence
        )


@dataclass(frozen=True)
class QualityModel:
    """A label model and the logistic regression classifier trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float


def _fit_scorer(
    features: np.ndarray, offsets: np.ndarray, soft_labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft labels and return ``(weights, bias)``. The bias is trained as the last weight."""
    weights, velocity = np.zeros((2, (1 << FEATURE_BITS) + 1))
    weights[-1] = math.log(PRIOR_GOOD_SHARE / (1 - PRIOR_GOOD_SHARE))
    rng = np.random.default_rng(0)
    sizes = np.diff(offsets)
    for step in range(STEPS if len(soft_labels) else 0):
        rows = rng.integers(len(soft_labels), size=STEP_DOCUMENTS)
        batch = features.take(expand_ranges(offsets[rows], sizes[rows]))
        indices = batch["index"].astype(np.intp)
        values = batch["value"].astype(np.float64)
        logits = (
            sum_segments(
                weights[indices] * values, lengths_to_offsets(sizes[rows]), np.float64
            )
            + weights[-1]
        )
        errors = (_sigmoid(logits) - soft_labels[rows]) / STEP_DOCUMENTS
        gradient = WEIGHT_DECAY * weights + np.bincount(
            indices, values * np.repeat(errors, sizes[rows]), len(weights)
        )
        gradient[-1] = errors.sum()
        velocity = MOMENTUM * velocity + gradient
        weights -= STEP_SIZE * (1 - step / STEPS) * velocity
    return weights[:-1], float(weights[-1])


def _encode_votes(text_features: TextFeatures) -> pa.Array:
    votes = text_features.votes()
    return pack_binary(
        votes.ravel(), np.arange(len(votes) + 1) * len(LABELLING_FUNCTIONS)
    )


def _decode_votes(column: pa.ChunkedArray) -> np.ndarray:
    return unpack_binary(column.combine_chunks())[0].reshape(
        -1, len(LABELLING_FUNCTIONS)
    )


def fit_quality_model(docs: DataFrame, sample_size: int = 8192) -> QualityModel:
    """Fit a quality model using only the deduplicated texts of ``docs``. Texts without words are ignored.

    The label model is fitted to the votes on all documents, aggregated into at most 3 ** 8 pattern counts. The
    classifier is fitted to the ``sample_size`` texts with the smallest hashes, each of which takes 16 KB at most
    and 1.3 KB typically. With no training texts, the model accepts every text that contains words.
    """

    def compute_votes(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [_encode_votes(TextFeatures(texts))], ["votes"]
        )

    def compute_votes_and_features(texts: pa.Array) -> pa.StructArray:
        text_features = TextFeatures(texts)
        return pa.StructArray.from_arrays(
            [_encode_votes(text_features), text_features.feature_vectors()],
            ["votes", "features"],
        )

    texts = docs.select(xxhash64(text_or_empty()).alias("text_hash"), "text")
    votes = with_text_columns(
        repartition_small_input(texts), compute_votes, "votes binary"
    ).where(col("votes") != bytes(len(LABELLING_FUNCTIONS)))
    with small_batches(docs.sparkSession):
        votes = materialize(votes.select("text_hash", "votes").distinct(), "votes")
    pattern_counts = votes.groupBy("votes").count().toArrow().sort_by("votes")
    label_model = LabelModel.fit(
        _decode_votes(pattern_counts["votes"]), pattern_counts["count"].to_numpy()
    )

    sampled_hashes = votes.select("text_hash").orderBy("text_hash").limit(sample_size)
    sample = texts.join(broadcast(sampled_hashes), "text_hash", "left_semi").distinct()
    with small_batches(docs.sparkSession):
        sample = (
            with_text_columns(
                sample, compute_votes_and_features, "votes binary, features binary"
            )
            .drop("text")
            .toArrow()
        )
    sample = sample.sort_by("text_hash")
    features = unpack_binary(sample["features"].combine_chunks(), FEATURE_DTYPE)
    model = QualityModel(
        label_model,
        *_fit_scorer(*features, label_model.posterior(_decode_votes(sample["votes"])))
    )
    # Release the sample and its copies, or Arrow's memory pool would retain that memory through all later jobs.
    del sample, features
    pa.default_memory_pool().release_unused()
    return model


def _score_texts(
    model: QualityModel, threshold: float, texts: pa.Array
) -> pa.StructArray:
    text_features = TextFeatures(texts)
    has_words = text_features.words.lengths > 0
    scores = _sigmoid(text_features.weighted(model.weights) + model.bias) * has_words
    return pa.StructArray.from_arrays(
        [scores, has_words & (scores >= threshold)], ["quality_score", "kept"]
    )


def score_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, the probability that the full text is good, and a ``kept`` flag to ``docs``.

    By default the model is fitted to ``docs`` itself. Null, empty and blank texts score 0 and are not kept.
    Identical texts get identical scores, and ``threshold`` is inclusive. Existing columns with the output names
    are overwritten, and an empty input gives an empty result.
    """
    model = model or fit_quality_model(docs)
    output_schema = "quality_score double, kept boolean"
    return with_text_columns(
        repartition_small_input(docs),
        lambda texts: _score_texts(model, threshold, texts),
        output_schema,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` keeps, leaving all columns unchanged.

    Texts are scored eagerly, in small batches, and the digests of the rejected ones are materialized. Reading the
    result therefore needs no Python workers, whose buffers would otherwise stay on the executors through all later jobs.
    """
    digest = unhex(sha2(text_or_empty(), 256)).alias("digest")
    scored = score_quality(docs.select("text"), model, threshold)
    with small_batches(docs.sparkSession):
        rejected_digests = materialize(
            scored.where(~col("kept")).select(digest).distinct(), "rejected"
        )
    return anti_join_keys(
        docs.select(digest, struct("*").alias("row")), rejected_digests
    ).select("row.*")
