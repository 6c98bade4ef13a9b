"""Linear correction to a baseline price, used for gap filling and forecasting.

The model predicts the log ratio of the actual price to the baseline from features that are also
log ratios. One set of weights therefore applies to all series regardless of price level,
including series not seen in training.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, ln, zeroifnull

from tickloom.sources.files import StorePath

# Training examples with a larger log move are downweighted so bad ticks do not dominate the fit.
_TYPICAL_MOVE = 0.01
# Regularisation strength: the prior has the weight of a few typical training examples.
_PRIOR_STRENGTH = 1e-4
# Guards against overflow and underflow in exp(); real prices never reach this limit.
_MAX_CORRECTION = 600.0


def downweight_outliers(feature: Column) -> Column:
    """Shrink a feature derived from a series' own quotes towards 0 as it exceeds typical moves.

    A move that large is more likely a bad tick than a real price change.
    """
    return feature / (1 + (feature / (2 * _TYPICAL_MOVE)) ** 4)


@dataclass(frozen=True)
class PriceCorrection:
    """Linear model with one weight per feature column. Null features are treated as 0."""

    weights: Mapping[str, float]

    def fit(
        self, training_df: DataFrame, label_column: str, baseline_column: str
    ) -> PriceCorrection:
        """Fit a ridge regression that shrinks towards the current weights where data is sparse.

        A single distributed aggregation computes the normal equations, whose size is quadratic
        in the number of features.
        """
        features = [zeroifnull(name) for name in self.weights]
        terms = [*features, ln(col(label_column) / col(baseline_column))]
        max_magnitude = greatest(lit(_TYPICAL_MOVE), *map(F.abs, terms))
        weighted_df = training_df.withColumns(
            {
                f"term{index}": term * _TYPICAL_MOVE / max_magnitude
                for index, term in enumerate(terms)
            }
        )
        product_exprs = (
            f"coalesce(sum(term{row} * term{column}), 0D)"
            for row in range(len(features))
            for column in range(len(terms))
        )
        sums = np.array(weighted_df.selectExpr(*product_exprs).first()).reshape(
            len(features), len(terms)
        )
        prior = np.array(list(self.weights.values()))
        fitted_weights = np.linalg.solve(
            sums[:, :-1] + _PRIOR_STRENGTH * np.eye(len(prior)),
            sums[:, -1] + _PRIOR_STRENGTH * prior,
        )
        return PriceCorrection(
            dict(zip(self.weights, fitted_weights.tolist(), strict=True))
        )

    def apply(self, baseline_column: str) -> Column:
        """Return the corrected price, which is positive and finite wherever the baseline is."""
        correction = sum(
            weight * zeroifnull(name) for name, weight in self.weights.items()
        )
        clipped = least(
            greatest(correction, lit(-_MAX_CORRECTION)), lit(_MAX_CORRECTION)
        )
        return col(baseline_column) * exp(clipped)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version in the directory ``path``, keeping earlier versions."""
        model_dir = StorePath(spark, path)
        latest_version = max(
            (int(name.removesuffix(".json")) for name in model_dir.names()), default=0
        )
        (model_dir / f"{latest_version + 1:06d}.json").write_text(
            json.dumps(dict(self.weights), indent=2)
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> PriceCorrection:
        """Load the latest model version from the directory ``path``."""
        model_dir = StorePath(spark, path)
        versions = model_dir.names()
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {path}")
        return PriceCorrection(json.loads((model_dir / versions[-1]).read_text()))
