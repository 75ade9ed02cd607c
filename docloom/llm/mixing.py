"""Compute sampling rates that match a corpus to a target domain mix, using soft domain membership.

A classifier gives each document a probability ``p[d]`` per domain. At rate ``r``, a document of ``n`` tokens adds
``r * n * p[d]`` expected tokens to domain ``d``. The rates are fitted to the targets by least squares. Only built-in
DataFrame functions are used, so no row leaves the JVM. Text is tokenized on ASCII whitespace.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    replace,
    shiftrightunsigned,
    spark_partition_id,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from docloom.llm.corpus import WHITESPACE, to_keyed_rows, row_key, text_or_empty
from docloom.operators.joins import lookup_join
from docloom.operators.sizing import repartition_small_input
from docloom.scratch import materialize

# Number of feature hashing buckets, which bounds the size of the broadcast model.
N_FEATURES = 1 << 16

# Smoothing weight of the pooled word distribution in each domain's own, so that no single word rules a domain out.
POOLED_SHARE = 0.1

# Fixed-point scale for log-likelihood ratios. Storing them as integers makes results independent of summation order.
UNIT = 1_000_000


def _features(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Explode text into one row per word, with its ``pos`` and hashed ``feature``.

    Every text yields at least one row. ``feature`` is null where the word is empty.
    """
    normalized_text = text_or_empty()
    for char in WHITESPACE.replace(" ", ""):
        normalized_text = replace(normalized_text, lit(char), lit(" "))
    words = df.select(
        *passthrough_cols, posexplode(split(normalized_text, " ")).alias("pos", "word")
    )
    return words.withColumn(
        "feature", when(col("word") != "", pmod(xxhash64("word"), lit(N_FEATURES)))
    )


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes classifier. ``evidence`` holds each feature's log-likelihood ratio for each domain."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    evidence: DataFrame

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, domains: Sequence[str]
    ) -> "DomainClassifier":
        """Train on all ``(text, domain)`` rows whose domain is in ``domains``.

        A domain without examples is never predicted. With no examples at all, every domain is equally likely.
        """
        domain_index = (
            array_position(lit(list(domains)), col("domain").cast("string")) - 1
        )
        examples = (
            repartition_small_input(labelled_docs)
            .select("text", domain_index.alias("number"))
            .filter(col("number") >= 0)
        )
        count_cols = [f"n{d}" for d in range(len(domains))]
        words = _features(examples, "number").filter(col("feature").isNotNull())
        count_exprs = (
            count_if(col("number") == d).alias(name)
            for d, name in enumerate(count_cols)
        )
        counts = materialize(
            words.groupBy("feature").agg(*count_exprs), "feature-counts"
        )
        totals = counts.agg(*(zeroifnull(F.sum(name)) for name in count_cols)).first()
        priors = tuple(
            total / sum(totals) if any(totals) else 1 / len(domains) for total in totals
        )
        pooled_count = sum(map(col, count_cols))
        ratios = (
            col(name) / pooled_count / prior if prior else lit(0.0)
            for name, prior in zip(count_cols, priors)
        )
        log_ratios = (
            log(POOLED_SHARE + (1 - POOLED_SHARE) * ratio) for ratio in ratios
        )
        scaled_log_ratios = (
            (UNIT * value).cast("bigint").alias(f"e{d}")
            for d, value in enumerate(log_ratios)
        )
        return cls(tuple(domains), priors, counts.select("feature", *scaled_log_ratios))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``(key, n_tokens, posteriors)`` for each row. Word scores are summed map-side, before the shuffle.

        Words are far from independent, so the summed log-likelihood ratios are divided by the square root of the
        token count. Duplicate rows within a task are aggregated together, because generated row ids would not be
        stable across task retries.
        """
        rows = repartition_small_input(docs).select(
            spark_partition_id().alias("task"), row_key().alias("key"), "text"
        )
        words = _features(rows, "task", "key.*").join(
            broadcast(self.evidence), "feature", "left"
        )
        n_rows = count_if(col("pos") == 0).cast("int")
        doc_totals = words.groupBy("task", "doc_id", "text_hash").agg(
            array_repeat((count("feature") / n_rows).cast("bigint"), n_rows).alias(
                "repeats"
            ),
            *(
                (zeroifnull(F.sum(f"e{d}")) / n_rows / UNIT).alias(f"e{d}")
                for d in range(len(self.domains))
            ),
        )
        doc_totals = doc_totals.withColumn("n_tokens", explode("repeats"))
        damping = sqrt(greatest("n_tokens", lit(1)))
        logits = [
            col(f"e{d}") / damping + (math.log(p) if p else -math.inf)
            for d, p in enumerate(self.priors)
        ]
        exp_logits = transform("logits", lambda logit: exp(logit - array_max("logits")))
        posteriors = transform(
            "odds",
            lambda value: value / aggregate("odds", lit(0.0), lambda acc, x: acc + x),
        )
        scored = doc_totals.withColumn("logits", array(*logits)).withColumn(
            "odds", exp_logits
        )
        return scored.select(
            struct("doc_id", "text_hash").alias("key"),
            "n_tokens",
            posteriors.alias("posteriors"),
        )


def fit_sampling_rates(
    memberships: DataFrame,
    target_shares: Sequence[float],
    token_share: float | None,
    max_rate: float,
    tolerance: float = 1e-4,
    max_iterations: int = 100,
) -> Column:
    """Fit a sampling rate, from 0 to ``max_rate``, for each row of the materialized ``(n_tokens, posteriors)``.

    Projected gradient descent minimises the squared residuals of the per-domain token totals, each normalized by
    the domain's available tokens. With this scaling a step size of 1 is stable, and exact for hard memberships.

    Each iteration runs one aggregation over all rows and yields one update per domain. The returned expression
    replays those updates per row, so no data is rewritten. Iteration stops once no total changes by more than
    ``tolerance`` times the token budget.

    If ``token_share`` is None, the budget is the largest at which every domain meets its share without upsampling.
    """

    def compute_domain_totals(rate: Column) -> list[float]:
        tokens = memberships.select(
            (rate * col("n_tokens")).alias("tokens"), "posteriors"
        )
        return list(
            tokens.agg(
                *(zeroifnull(F.sum(col("tokens") * p)) for p in posteriors)
            ).first()
        )

    def apply_gradient_step(rate: Column, domain_updates: Column) -> Column:
        unclipped_rate = rate + sum(
            p * domain_updates[d] for d, p in enumerate(posteriors)
        )
        return least(greatest(unclipped_rate, lit(0.0)), lit(float(max_rate)))

    posteriors = [col("posteriors")[d] for d in range(len(target_shares))]
    available_tokens = compute_domain_totals(lit(1.0))
    if token_share is None:
        budgets = (
            tokens / share
            for tokens, share in zip(available_tokens, target_shares)
            if share > 0
        )
        token_share = (
            min(budgets, default=0.0) / sum(available_tokens)
            if any(available_tokens)
            else 1.0
        )
    budget = token_share * sum(available_tokens)
    initial_rate = float(min(token_share, max_rate))
    steps, rate, totals = (
        [],
        lit(initial_rate),
        [initial_rate * tokens for tokens in available_tokens],
    )
    for _ in range(max_iterations):
        residuals = (
            share * budget - total for share, total in zip(target_shares, totals)
        )
        steps.append(
            lit(
                [
                    residual / max(tokens, 1.0)
                    for residual, tokens in zip(residuals, available_tokens)
                ]
            )
        )
        rate = aggregate(array(*steps), lit(initial_rate), apply_gradient_step)
        previous_totals, totals = totals, compute_domain_totals(rate)
        if (
            max(
                abs(current - previous)
                for current, previous in zip(totals, previous_totals)
            )
            <= tolerance * budget
        ):
            break
    return rate


def compute_mixing_rates(
    docs: DataFrame,
    labelled_docs: DataFrame,
    targets: Mapping[str, float],
    token_share: float | None = 1.0,
    max_rate: float = 4.0,
) -> DataFrame:
    """Return ``(key, doc_id, n_tokens, posteriors, domain, rate, n_copies)`` for each row of ``docs``.

    ``labelled_docs`` holds ``(text, domain)`` training examples. ``targets`` maps each domain to its weight in a mix
    that is ``token_share`` times the size of the corpus. ``posteriors`` follows the order of ``targets``, and
    ``domain`` is the most probable domain, with ties going to the first. ``n_copies`` is the rate, rounded up or
    down based on a hash of the row.

    If ``token_share`` is None, the mix is as large as the limiting domain allows without upsampling. With no
    examples at all, there is no known limiting domain, so the mix is the same size as the corpus.

    The weight of a domain without examples is redistributed to the others. Infeasible targets are approximated as
    closely as possible. A null or empty text has no tokens, and its posteriors equal the priors. Duplicate rows are
    each counted and get the same result, including those with null ids. Other columns are ignored, and empty input
    gives an empty result.
    """
    if not targets or min(targets.values()) < 0 or not sum(targets.values()):
        raise ValueError("targets need weights that are not negative and not all zero")
    classifier = DomainClassifier.fit(labelled_docs, list(targets))
    memberships = materialize(classifier.predict(docs), "memberships")
    weights = [
        weight if prior else 0.0
        for weight, prior in zip(targets.values(), classifier.priors)
    ]
    if token_share is None and classifier.evidence.isEmpty():
        token_share = 1.0
    rate = fit_sampling_rates(
        memberships,
        [weight / (sum(weights) or 1) for weight in weights],
        token_share,
        max_rate,
    )
    argmax_position = array_position("posteriors", array_max("posteriors")).cast("int")
    uniform_draw = shiftrightunsigned(xxhash64("key"), 32) / 2**32
    return memberships.select(
        "key",
        "key.doc_id",
        "n_tokens",
        "posteriors",
        element_at(lit(list(targets)), argmax_position).alias("domain"),
        rate.alias("rate"),
    ).withColumn("n_copies", floor(col("rate") + uniform_draw))


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Emit each row of ``docs`` ``n_copies`` times, as given by ``compute_mixing_rates``, with all columns unchanged."""
    copy_overrides = (
        rates.filter(col("n_copies") != 1)
        .groupBy("key")
        .agg(F.max("n_copies").alias("n_copies"))
    )
    rows = lookup_join(
        to_keyed_rows(docs),
        materialize(copy_overrides, "copies"),
        "key",
        "left",
        keys_like=rates,
    )
    copies = array_repeat(lit(0), coalesce("n_copies", lit(1)).cast("int"))
    return rows.select("row", explode(copies)).select("row.*")
