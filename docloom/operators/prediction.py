"""Impute missing film attributes from text features. ``features`` holds distinct ``(id, feature)`` rows."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    exp,
    inline,
    lit,
    log,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from docloom.operators.joins import lookup_join
from docloom.operators.sizing import (
    broadcast_if_small,
    fits_broadcast,
    with_reliable_size,
    repartition_to_fit_memory,
    repartition_by_keys,
)
from docloom.scratch import materialize

# Bias feature added to every film. Its weights are the priors, so films without any text are scored too.
BIAS_FEATURE = ""

# Pseudocount that smooths each feature's statistics toward the global average.
SMOOTHING = 5.0

# A feature is selected only if its films differ from the global average by this many standard errors.
SIGNIFICANCE_THRESHOLD = 3.0

# Number of regression weights. Features are hashed into this many buckets, regardless of vocabulary size.
REGRESSION_WEIGHTS = 1 << 18

# Fixed-precision type for weights and estimates, so results do not depend on summation order.
_EXACT = "decimal(18,6)"


def with_bias(features: DataFrame, films: DataFrame) -> DataFrame:
    return features.union(films.select("id", lit(BIAS_FEATURE)))


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def label_weights(features: DataFrame, examples: DataFrame) -> DataFrame:
    """Train on ``(id, labels)`` and return ``(feature, weights)``, each feature's log-odds weight per label.

    This is one-vs-rest naive Bayes. The model is trained by counting and stored as a table, so neither the
    vocabulary nor the labels have to fit on one machine.
    """
    counts = materialize(
        features.join(broadcast_if_small(examples), "id")
        .select("feature", posexplode("labels").alias("elem", "label"))
        .groupBy("feature", "label")
        .agg(count("*").alias("n_both"), count_if(col("elem") == 0).alias("n_first"))
        .withColumn("n_films", F.sum("n_first").over(Window.partitionBy("feature"))),
        "label-counts",
    )
    n_both = col("n_both")
    n_films = col("n_films")
    prior = col("prior")
    is_bias = col("feature") == BIAS_FEATURE
    priors = counts.filter(is_bias).select(
        "label", (n_both / (n_films + 1)).alias("prior")
    )
    z_score = (n_both - n_films * prior) / sqrt(n_films * prior * (1 - prior) + 0.25)
    log_odds_ratio = _log_odds(
        (n_both + SMOOTHING * prior) / (n_films + SMOOTHING)
    ) - _log_odds(prior)
    weight = when(is_bias, _log_odds(prior)).otherwise(log_odds_ratio).cast(_EXACT)
    return (
        lookup_join(counts, with_reliable_size(priors, "priors"), "label")
        .filter(is_bias | (z_score > SIGNIFICANCE_THRESHOLD))
        .groupBy("feature")
        .agg(collect_list(struct("label", weight.alias("weight"))).alias("weights"))
    )


def predict_labels(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``(id, label, confidence)``: each film's most likely label and its probability under ``label_weights``."""
    best = F.min(struct((-col("log_odds")).alias("against"), "label"))
    return (
        lookup_join(
            repartition_by_keys(features, "id"),
            materialize(weights, "label-weights"),
            "feature",
        )
        .select("id", inline("weights"))
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("log_odds"))
        .groupBy("id")
        .agg(
            best["label"].alias("label"),
            (1 / (1 + exp(best["against"]))).alias("confidence"),
        )
    )


def _select_significant_features(
    examples: DataFrame, mean: float, stddev: float
) -> DataFrame:
    statistic = F.abs(F.sum(col("value").cast(_EXACT)) - mean * count("*")) / sqrt(
        count("*") + SMOOTHING
    )
    flagged = examples.groupBy("feature").agg(
        (statistic > SIGNIFICANCE_THRESHOLD * stddev).alias("is_telling")
    )
    return materialize(
        flagged.filter(col("is_telling") | (col("feature") == BIAS_FEATURE)).select(
            "feature"
        ),
        "telling",
    )


def predict_missing_values(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Train on the ``(id, value)`` rows with a non-null value and return ``(id, estimate)`` for the rest.

    Fits a ridge regression with L-BFGS on all statistically significant features. These stay in a table and are
    mapped into the model by feature hashing. Returns no estimates if there is no training data.
    """
    is_labeled = col("value").isNotNull()
    mean, stddev = targets.agg(
        avg(col("value").cast(_EXACT)).cast("double"), stddev_pop("value")
    ).first()
    if not stddev:
        return (
            targets.filter(~is_labeled)
            .select("id", lit(mean).cast("double").alias("estimate"))
            .dropna()
        )

    # Feature rows repeat the film id and compress well, so partitions sized by file or shuffle bytes get too many rows.
    partitioned = (
        features
        if fits_broadcast(targets)
        else repartition_to_fit_memory(features, "id")
    )
    joined = materialize(
        partitioned.join(broadcast_if_small(targets), "id"), "features"
    )
    significant = lookup_join(
        joined,
        _select_significant_features(joined.filter(is_labeled), mean, stddev),
        "feature",
    )
    significant = repartition_to_fit_memory(significant, "id", size_of=features)
    feature_bags = significant.groupBy("id", "value").agg(
        collect_list("feature").alias("features")
    )
    hashing_tf = HashingTF(
        inputCol="features", outputCol="vector", numFeatures=REGRESSION_WEIGHTS
    )
    vectors = hashing_tf.transform(materialize(feature_bags, "feature-bags"))
    ridge = LinearRegression(
        featuresCol="vector", labelCol="value", solver="l-bfgs", regParam=0.1
    )
    predictions = ridge.fit(vectors.filter(is_labeled)).transform(
        vectors.filter(~is_labeled)
    )
    return predictions.select("id", F.round("prediction", 4).alias("estimate"))
