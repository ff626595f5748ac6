"""Model evaluation metrics. Each scans the predictions once and then works from per-class counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.basics import divide_or_zero
from landfall.operators.joins import Lookup

# Probabilities are clipped to this minimum before taking the log, so that a zero probability has a finite loss.
MIN_PROBABILITY = 1e-15


def accuracy(actual: Column, predicted: Column) -> Column:
    """Return an aggregate for the fraction of correct predictions, which is null for empty input."""
    return F.avg(actual.eqNullSafe(predicted).cast("double"))


def log_loss(probability: Column, weight: Column | None = None) -> Column:
    """Return an aggregate for the optionally weighted mean of -ln p, where p is the true class's probability."""
    loss = 0.0 - F.log(F.greatest(probability, F.lit(MIN_PROBABILITY)))
    return F.avg(loss) if weight is None else F.sum(weight * loss) / F.sum(weight)


def hit_rate(rank: Column, k: int) -> Column:
    """Return an aggregate for the fraction of rows whose true class is in the top ``k``. A null rank is a miss."""
    return F.avg(F.when(rank <= k, 1.0).otherwise(0.0))


def ndcg(rank: Column, k: int) -> Column:
    """Return an aggregate for the mean of 1 / log2(rank + 1), with 0 gain for a true class outside the top ``k``."""
    return F.avg(F.when(rank <= k, 1 / F.log2(rank + 1)).otherwise(0.0))


def _pair_counts(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    pairs_df = df.select(actual.alias("actual"), predicted.alias("predicted"))
    return Lookup.of(
        pairs_df.groupBy("actual", "predicted").agg(F.count("*").alias("rows"))
    ).frame


def confusion_matrix(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """Return ``rows``, their ``share`` of the actual class and the overall ``accuracy`` per observed label pair."""
    counts_df = _pair_counts(df, actual, predicted)
    num_correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")))
    return counts_df.withColumns(
        {
            "share": F.col("rows") / F.sum("rows").over(Window.partitionBy("actual")),
            "accuracy": counts_df.agg(
                divide_or_zero(num_correct, F.sum("rows"))
            ).scalar(),
        }
    )


def classification_report(
    df: DataFrame, actual: Column, predicted: Column
) -> DataFrame:
    """Return precision, recall and F1 per ``label`` (scope 'class'), plus macro, weighted and micro averages.

    They are derived from actual positives (``support``), predicted positives (``guesses``) and true positives
    (``right``).
    """
    count_cols = ("support", "guesses", "right")
    label = F.col("label")
    num_rows = F.col("rows")
    true_positives = F.col("right")
    support = F.col("support")
    is_actual = label == F.col("actual")
    is_predicted = label == F.col("predicted")
    counts_df = (
        _pair_counts(df, actual, predicted)
        .withColumn(
            "label",
            F.explode(
                F.array_distinct(F.array_compact(F.array("actual", "predicted")))
            ),
        )
        .groupBy("label")
        .agg(
            F.sum(F.when(is_actual, num_rows).otherwise(0)).alias("support"),
            F.sum(F.when(is_predicted, num_rows).otherwise(0)).alias("guesses"),
            F.sum(F.when(is_actual & is_predicted, num_rows).otherwise(0)).alias(
                "right"
            ),
        )
    )
    metrics = {
        "precision": divide_or_zero(true_positives, F.col("guesses")),
        "recall": divide_or_zero(true_positives, support),
        "f1": divide_or_zero(2 * true_positives, F.col("guesses") + support),
    }
    averages = {
        "macro": lambda metric: divide_or_zero(F.sum(metric), F.count("*")),
        "weighted": lambda metric: divide_or_zero(
            F.sum(metric * support), F.sum(support)
        ),
        "micro": lambda metric: divide_or_zero(F.sum(true_positives), F.sum(support)),
    }
    average_structs = [
        F.struct(
            F.lit(scope).alias("scope"),
            F.lit("").alias("label"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_cols),
            *(average(metric).alias(name) for name, metric in metrics.items()),
        )
        for scope, average in averages.items()
    ]
    per_class_df = counts_df.select(
        F.lit("class").alias("scope"),
        label,
        *count_cols,
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return per_class_df.unionByName(
        counts_df.agg(F.array(*average_structs).alias("rows")).select(F.inline("rows"))
    )


def log_loss_report(df: DataFrame, actual: Column, probability: Column) -> DataFrame:
    """Return ``rows``, ``zero_rows`` (true class has probability 0) and ``log_loss`` per true ``label`` and overall."""
    prob = F.col("chance")
    per_class_df = Lookup.of(
        df.select(
            F.lit("class").alias("scope"),
            actual.alias("label"),
            probability.alias("chance"),
        )
        .groupBy("scope", "label")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(prob == 0).alias("zero_rows"),
            log_loss(prob).alias("log_loss"),
        )
    ).frame
    overall_df = per_class_df.agg(
        F.lit("all").alias("scope"),
        F.lit("").alias("label"),
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("rows", "zero_rows")
        ),
        F.try_divide(F.sum(F.col("log_loss") * F.col("rows")), F.sum("rows")).alias(
            "log_loss"
        ),
    )
    return per_class_df.unionByName(overall_df)


def ranking_report(df: DataFrame, rank: Column, max_k: int) -> DataFrame:
    """Return ``rows``, ``hits``, ``hit_rate`` and ``ndcg`` for each ``k`` up to ``max_k``, given true class ranks."""
    true_rank = F.col("rank")
    metrics_at_k = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("rows"),
            F.count_if(true_rank <= k).alias("hits"),
            hit_rate(true_rank, k).alias("hit_rate"),
            ndcg(true_rank, k).alias("ndcg"),
        )
        for k in range(1, max_k + 1)
    ]
    return (
        df.select(rank.alias("rank"))
        .agg(F.array(*metrics_at_k).alias("cut_offs"))
        .select(F.inline("cut_offs"))
    )
