"""A text quality classifier trained with positive-unlabelled (PU) learning, so only good examples need labels.

Unlabelled text is a mixture of positives (good) and negatives (bad), with positive fraction ``prior``. The negative
risk is therefore the loss on unlabelled text minus ``prior`` times the loss on trusted text. This estimate is unbiased
but can fall below zero, which leads to overfitting, so it is clamped at zero (Kiryo et al., 2017).

The class prior comes from an initial model that separates trusted from unlabelled text. Its top score bins hold only
positives, so there the unlabelled fraction over the trusted one is the prior (best-bin estimation; Garg et al., 2021).

Only the initial model is fitted on a sample. A single aggregation then groups all rows into a bounded histogram, by
initial score and most extreme statistic. The prior and the risk are computed from it, so every row contributes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import settle, unique_column_name
from landfall.llm.text_statistics import STATISTICS, text_statistics
from landfall.llm.training import Storable, sample_by_hash, sigmoid
from landfall.llm.vectors import to_matrix

# Statistics are clipped to this many standard deviations from the mean.
_MAX_Z_SCORE = 6.0
_SCORE_BINS = 1000
# Probability that the prior estimate uses a bin whose fractions fall outside their confidence bounds.
_CONFIDENCE_DELTA = 0.1


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier. The class ``prior`` is estimated if not provided.

    The initial model uses at most ``sample_rows`` trusted and ``sample_rows`` unlabelled rows, sampled by id hash.
    """

    sample_rows: int = 20_000
    prior: float | None = None
    shrinkage: float = 1e-3
    iterations: int = 300
    learning_rate: float = 0.1
    seed: int = 0


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` per row, materialised so fitting and scoring scan the text only once."""
    return settle(docs.select("doc_id", text_statistics().alias("statistics")))


class _HistogramCells(NamedTuple):
    """Per-cell aggregates: initial score bin, trusted row count, total row count and mean hinge basis."""

    bins: np.ndarray
    trusted: np.ndarray
    unlabelled: np.ndarray
    basis: np.ndarray


@dataclass(frozen=True)
class QualityModel(Storable):
    """Logistic model over standardised text statistics, with separate slopes above and below each mean."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        doc_stats: DataFrame,
        trusted_ids: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityModel:
        """Fit on the output of ``compute_document_statistics`` (all treated as unlabelled) and known-good ``doc_id``s.

        Trusted documents should be representative of good ones. Null, duplicate and unmatched ``trusted_ids`` are
        ignored. With no trusted documents the model is untrained and scores every text that has words as 0.5.
        """
        labels = trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
        train_df = settle(doc_stats.join(labels, "doc_id", "left"))
        positives, unlabelled = (
            to_matrix(
                sample_by_hash(df, settings.sample_rows, settings.seed).toArrow()[
                    "statistics"
                ],
                len(STATISTICS),
            )
            for df in (train_df.filter("trusted"), train_df)
        )
        if len(positives) == 0:
            return cls(
                np.zeros(len(STATISTICS)),
                np.ones(len(STATISTICS)),
                np.zeros(2 * len(STATISTICS) + 1),
                0.5,
            )
        means = unlabelled.mean(axis=0)
        stds = np.maximum(unlabelled.std(axis=0), 0.05)
        positives, unlabelled = (
            _hinge_basis((features - means) / stds)
            for features in (positives, unlabelled)
        )

        initial_model = cls(
            means,
            stds,
            _fit_logistic_regression(positives, unlabelled, settings.shrinkage),
            0.5,
        )
        cells = initial_model._cells(train_df)
        prior = _estimate_prior(cells) if settings.prior is None else settings.prior
        return cls(
            means,
            stds,
            _minimise_risk(cells, prior, initial_model.weights, settings),
            prior,
        )

    def score(self, statistics: Column) -> Column:
        """Return the quality score in [0, 1] as a native column expression. Null, empty or blank text scores 0."""
        logit = F.lit(float(self.weights[-1]))
        for z, slope_above, slope_below in zip(
            self._distances(statistics), *self.weights[:-1].reshape(2, -1).tolist()
        ):
            logit += F.least(F.abs(z), F.lit(_MAX_Z_SCORE)) * F.when(
                z > 0, slope_above
            ).otherwise(slope_below)
        return F.when(
            statistics[STATISTICS.index("log_words")] > 0, 1 / (1 + F.exp(-logit))
        ).otherwise(0.0)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column computed from each row's full ``text``. Requires no shuffle."""
        stats_col = unique_column_name(docs, "statistics")
        with_stats = docs.withColumn(stats_col, text_statistics())
        return with_stats.withColumn("score", self.score(F.col(stats_col))).drop(
            stats_col
        )

    def _distances(self, statistics: Column) -> list[Column]:
        moments = zip(self.means.tolist(), self.spreads.tolist())
        return [(statistics[i] - mean) / std for i, (mean, std) in enumerate(moments)]

    def _cells(self, train_df: DataFrame) -> _HistogramCells:
        statistics = F.col("statistics")
        basis = F.col("basis")
        signed_z = [sign * z for sign in (1, -1) for z in self._distances(statistics)]
        clipped = F.transform(
            F.array(*signed_z),
            lambda z: F.least(F.greatest(z, F.lit(0.0)), F.lit(_MAX_Z_SCORE)),
        )
        scored = train_df.select(
            "trusted", self.score(statistics).alias("score"), clipped.alias("basis")
        )
        grouped = scored.groupBy(
            F.floor(F.col("score") * _SCORE_BINS),
            F.array_position(basis, F.array_max(basis)),
        )
        histogram = grouped.agg(
            F.count("trusted"),
            F.count("*"),
            *(F.avg(basis[i]) for i in range(len(signed_z))),
        )
        table = np.column_stack(histogram.toArrow().columns)
        bins, _, n_trusted, n_unlabelled, *means = table[np.lexsort(table.T[:2])].T
        return _HistogramCells(
            bins.astype(int),
            n_trusted,
            n_unlabelled,
            np.column_stack([*means, np.ones(len(bins))]),
        )


def _estimate_prior(cells: _HistogramCells) -> float:
    """Return the ratio of unlabelled to trusted tail fractions at the cutoff with the lowest upper confidence bound."""
    counts = np.array(
        [
            np.bincount(cells.bins, n_rows)[::-1].cumsum()
            for n_rows in (cells.trusted, cells.unlabelled)
        ]
    )
    trusted_frac, unlabelled_frac = (counts / counts[:, -1:])[:, counts[0] > 0]
    error_margin = np.sqrt(np.log(4 / _CONFIDENCE_DELTA) / (2 * counts[:, -1])).sum()
    best_bin = np.argmin((unlabelled_frac + error_margin) / trusted_frac)
    return float(unlabelled_frac[best_bin] / trusted_frac[best_bin])


def _hinge_basis(z_scores: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            z_scores.clip(0, _MAX_Z_SCORE),
            (-z_scores).clip(0, _MAX_Z_SCORE),
            np.ones(len(z_scores)),
        ]
    )


def _fit_logistic_regression(
    positives: np.ndarray, unlabelled: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit a trusted-vs-unlabelled logistic regression using Newton-style steps with a fixed bound on the Hessian."""
    moments = sum(
        features.T @ features / len(features) for features in (positives, unlabelled)
    )
    inv_hessian_bound = np.linalg.inv(moments / 4 + l2_penalty * np.eye(len(moments)))
    weights = np.zeros(len(moments))
    for _ in range(100):
        positive_term = sigmoid(-positives @ weights) @ positives / len(positives)
        unlabelled_term = sigmoid(unlabelled @ weights) @ unlabelled / len(unlabelled)
        weights -= inv_hessian_bound @ (
            unlabelled_term - positive_term + l2_penalty * weights
        )
    return weights


def _minimise_risk(
    cells: _HistogramCells,
    prior: float,
    init_weights: np.ndarray,
    settings: QualitySettings,
) -> np.ndarray:
    """Minimise the non-negative PU risk (sigmoid loss) with Adam.

    While the negative-class risk is below zero, take gradient ascent steps on it instead.
    """
    pos_mass = prior * cells.trusted / cells.trusted.sum()
    neg_mass = cells.unlabelled / cells.unlabelled.sum() - pos_mass
    weights, (moment1, moment2) = init_weights.copy(), np.zeros((2, len(init_weights)))
    for iteration in range(1, settings.iterations + 1):
        scores = sigmoid(cells.basis @ weights)
        grad = (
            (neg_mass - pos_mass if neg_mass @ scores >= 0 else -neg_mass)
            * scores
            * (1 - scores)
        ) @ cells.basis
        grad[:-1] += settings.shrinkage * weights[:-1]
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        learning_rate = settings.learning_rate * (
            1 - iteration / (settings.iterations + 1)
        )
        weights -= (
            learning_rate
            * (moment1 / (1 - 0.9**iteration))
            / (np.sqrt(moment2 / (1 - 0.99**iteration)) + 1e-8)
        )
    return weights
