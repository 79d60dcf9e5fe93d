"""Fit many ridge regressions in a single pass over the training data.

A least-squares fit needs only the Gram matrix (the sums of pairwise products of its terms), which
is additive. It is computed once per fold or month, so a model for any combination of them can be
solved from a few hundred numbers without rescanning the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.models.folds import N_FOLDS, NO_FOLD
from meterlens.operators.joins import Lookup


@dataclass(frozen=True)
class RidgeRegression:
    """Ridge regression of ``label``. The penalty is scale-invariant and in units of examples.

    Each fitted model is a row with an ``intercept`` and one ``weight_NAME`` column per feature.
    """

    features: tuple[str, ...]
    label: str
    penalty: float = 10.0

    def products(self, examples: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return each group's Gram matrix of ``[1, *features, label]`` as ``(*by, i, j, total)``.

        Unlabeled examples are skipped. Labeled examples must not have null features.
        """
        terms = [F.lit(1.0), *map(F.col, (*self.features, self.label))]
        return (
            examples.filter(F.col(self.label).isNotNull())
            .select("*", F.posexplode(F.array(*terms)).alias("i", "term"))
            .groupBy(*by, "i")
            .agg(
                F.array(*(F.sum(F.col("term") * other) for other in terms)).alias(
                    "totals"
                )
            )
            .select(*by, "i", F.posexplode("totals").alias("j", "total"))
        )

    def solve(self, products: DataFrame, by: Sequence[str]) -> DataFrame:
        """Fit one model per group by summing its ``products`` and solving the normal equations."""
        coef_names = ["intercept", *(f"weight_{name}" for name in self.features)]
        penalty = self.penalty

        def fit_group(sums: pa.Table) -> pa.Table:
            gram = np.zeros((len(coef_names) + 1,) * 2)
            gram[sums["i"].to_numpy(), sums["j"].to_numpy()] = sums["total"].to_numpy()
            n, means = gram[0, 0], gram[0, 1:] / gram[0, 0]
            covariance = gram[1:, 1:] / n - np.outer(means, means)
            variance = np.diag(covariance)[:-1]
            non_constant = np.flatnonzero(variance > 1e-9 * means[:-1] ** 2)
            regularized_cov = covariance[np.ix_(non_constant, non_constant)]
            regularized_cov += np.diag(variance[non_constant] * penalty / n)
            weights = np.zeros(len(variance))
            weights[non_constant] = np.linalg.solve(
                regularized_cov, covariance[non_constant, -1]
            )
            coefs = [means[-1] - weights @ means[:-1], *weights]
            group_keys = {name: sums[name][:1] for name in by}
            return pa.table(
                group_keys | {name: [value] for name, value in zip(coef_names, coefs)}
            )

        schema = products.select(
            *by, *(F.col("total").alias(name) for name in coef_names)
        ).schema
        summed = products.groupBy(*by, "i", "j").agg(F.sum("total").alias("total"))
        return summed.groupBy(*by).applyInArrow(fit_group, schema.toNullable())

    def cross_fit(self, examples: DataFrame, by: Sequence[str] = ()) -> Lookup:
        """Fit a model per group and held-out ``fold``, plus a final model keyed by ``NO_FOLD``."""
        other_folds = F.array_remove(
            F.lit(list(range(NO_FOLD, N_FOLDS))), F.col("fold")
        )
        keys = [*by, "fold"]
        products = self.products(examples, keys).withColumn(
            "fold", F.explode(other_folds)
        )
        return Lookup.of(self.solve(products, keys), keys)

    def estimate(self) -> Column:
        """Return the prediction for a row joined to its model, or null if no model matched."""
        terms = (F.col(name) * F.col(f"weight_{name}") for name in self.features)
        return sum(terms, F.col("intercept"))


def rmse(estimate: str, actual: str) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg((F.col(estimate) - F.col(actual)) ** 2))
