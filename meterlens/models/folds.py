"""Cross-fitting: every customer or meter is scored by a model trained on the other folds."""

from functools import partial
from itertools import count

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.session import run_concurrently

N_FOLDS = 5

# Sentinel fold ID for the final model, which holds out no fold.
NO_FOLD = -1


def assign_fold(key_col: str, seed: int = 0) -> Column:
    """Hash a key to a fold. Rows with the same key share a fold regardless of order or partitioning."""
    return F.pmod(F.xxhash64(F.lit(seed), key_col), N_FOLDS).cast("int")


def cross_fit(
    estimator: Estimator, examples: DataFrame, key_col: str, label_col: str
) -> tuple[list[tuple[DataFrame, Model | None]], Model | None]:
    """Fit an MLlib estimator once per held-out fold, and once on all labelled rows.

    ``examples`` has one row per key and should be checkpointed. Returns each fold's rows with its
    out-of-fold model, and the final model, which is also paired with the unlabelled rows. A model
    is ``None`` only when no other key has a label.
    """
    has_label = F.col(label_col).isNotNull()
    # A small set of labelled keys can all hash to one fold; retry with another seed to spread them.
    for seed in count():
        fold = F.when(has_label, assign_fold(key_col, seed)).otherwise(NO_FOLD)
        fold_sizes = dict(examples.filter(has_label).groupBy(fold).count().collect())
        if len(fold_sizes) >= min(2, sum(fold_sizes.values())):
            break

    def fit_excluding_fold(fold_id: int) -> Model | None:
        train_df = examples.filter(has_label & (fold != fold_id))
        return estimator.copy().fit(train_df) if fold_sizes.keys() - {fold_id} else None

    fold_ids = [NO_FOLD, *fold_sizes]
    models = run_concurrently(
        examples.sparkSession, *(partial(fit_excluding_fold, i) for i in fold_ids)
    )
    return [
        (examples.filter(fold == i), model) for i, model in zip(fold_ids, models)
    ], models[0]
