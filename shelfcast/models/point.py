"""Global boosted-tree point models over the twelve model inputs.

One model is shared by all series.  Trees need all inputs, so lags and means
are filled only at the model boundary: the 7-day mean, then the 30-day mean,
then 0.  Feature tables keep their NULLs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.boosting import PackedRows
from shelfcast.models.trees import Trees, joined
from shelfcast.operators.features import CATEGORICAL_INPUTS, FEATURE_COLUMNS, MODEL_INPUTS

VECTOR = "features"


@dataclass(frozen=True)
class BoostingSettings:
    """Settings of a boosted-tree fit.

    ``rounds`` is how many trees a fit without validation rows has, and the most
    that one with them may have.  The first tree takes a full step, the others
    one of ``rate``.  On absolute error trees are fitted to the signs of what is
    left, and leaves hold its medians.  ``min_leaf_rows`` keeps a leaf from isolating a few bulk-sale spikes, which
    otherwise makes squared-error trees generalise badly on a dirty feed.
    """

    loss: str = "squared"
    rounds: int = 20
    depth: int = 5
    rate: float = 0.15
    max_bins: int = 32
    min_leaf_rows: int = 100
    subsample: float = 1.0
    seed: int = 17
    validation_tol: float = 0.001


def filled_inputs(df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Cast the model inputs to double and fill NULL lags and means (mean 7, mean 30, 0)."""
    m7, m30 = F.col("sales_rolling_mean_7"), F.col("sales_rolling_mean_30")
    cols = []
    for c in inputs:
        x = F.col(c).cast("double")
        if c in FEATURE_COLUMNS:
            x = F.coalesce(x, m7.cast("double"), m30.cast("double"), F.lit(0.0))
        elif c in CATEGORICAL_INPUTS:
            x = F.coalesce(x, F.lit(0.0))
        cols.append(x.alias(f"_in_{c}"))
    return df.select("*", *cols)


def with_vector(df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Add the ``features`` vector assembled by name from the (filled) model inputs."""
    filled = filled_inputs(df, inputs)
    assembler = VectorAssembler(inputCols=[f"_in_{c}" for c in inputs], outputCol=VECTOR)
    out = assembler.transform(filled)
    return out.drop(*[f"_in_{c}" for c in inputs])


def best_round(validation_loss: Sequence[float], patience: int) -> int:
    """The round (1-based) with the lowest loss before the first ``patience`` rounds in a row that bring no gain."""
    best, best_loss = 1, float("inf")
    for r, value in enumerate(validation_loss, start=1):
        if value < best_loss:
            best, best_loss = r, value
        elif r - best >= patience:
            break
    return best


def add_predictions(df: DataFrame, predict: Callable[[np.ndarray], np.ndarray], inputs: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Add one column per output of ``predict``, which takes rows of filled inputs; inputs are matched by name."""
    names = list(names)

    @F.pandas_udf(", ".join(f"{n} double" for n in names))
    def outputs(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(predict(np.column_stack(columns)), columns=names)

    scored = filled_inputs(df, inputs).withColumn("_outputs", outputs(*[f"_in_{c}" for c in inputs]))
    return scored.select(*df.columns, *[F.col("_outputs")[n].alias(n) for n in names])


@dataclass(frozen=True)
class PointTrees:
    """A fit's trees up to the round that counts, the losses of all rounds, and what splits on each input gained."""

    trees: Trees
    validation_losses: list[float]
    fit_losses: list[float]
    gains: np.ndarray
    inputs: Sequence[str] = tuple(MODEL_INPUTS)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.trees.predict(x)

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Add the prediction to ``df``; inputs are matched by name, NULLs filled as in training."""
        return add_predictions(df, self.predict, self.inputs, [out])


def _boost(
    rows: DataFrame, settings: BoostingSettings, label: str, validation_col: str | None, inputs: Sequence[str],
    best: Callable[[list[float]], tuple[int, bool]], fit_losses: bool = False,
) -> PointTrees:
    """Boost until ``best`` (of the validation losses so far: the round that counts, and whether to end) or the settings end it.

    What the trees leave unexplained is kept with the rows, so a round costs one tree.
    """
    held = F.col(validation_col) if validation_col else F.lit(False)
    columns = [F.col(f"_in_{c}") for c in inputs]
    packed = PackedRows(filled_inputs(rows, inputs), columns, [F.col(label)], held, settings.max_bins, stored_every=25)
    absolute = settings.loss == "absolute"
    loss = (lambda left: np.abs(left[:, 0])) if absolute else (lambda left: left[:, 0] ** 2)
    parts: list[Trees] = []
    gains: list[np.ndarray] = []
    losses: tuple[list[float], list[float]] = [], []
    count, ended = settings.rounds, False
    while len(parts) < settings.rounds and not ended:
        signs = absolute and parts
        grown = packed.grow(
            (lambda left: np.sign(left[:, 0])) if signs else (lambda left: left[:, 0]),
            settings.depth, settings.min_leaf_rows, share=settings.subsample, seed=settings.seed + len(parts),
        )
        values = packed.leaf_quantiles(grown.levels, [0.5]) if absolute else grown.means[:, None]
        values = values * (settings.rate if parts else 1.0)
        parts.append(packed.trees(grown.levels, values))
        gains.append(grown.gains)
        packed.explain(grown.levels, values)
        losses[0].append(packed.loss(loss, held=validation_col is not None))
        if fit_losses:
            losses[1].append(packed.loss(loss, held=False))
        if validation_col:
            count, ended = best(losses[0])
    packed.release()
    return PointTrees(joined(parts).first(count), *losses, np.sum(gains[:count], axis=0), tuple(inputs))


def fit_point(
    train: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
    label: str = "sales",
    validation_col: str | None = None,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> PointTrees:
    """Fit one global boosted-tree model on ``train``, which is read twice and should be stored.

    With ``validation_col`` (a boolean column), those rows are held out of the
    fit, which ends with the first round that lowers their loss by less than
    the share ``validation_tol``.
    """

    def best(losses: list[float]) -> tuple[int, bool]:
        ended = len(losses) > 1 and min(losses[:-1]) - losses[-1] < settings.validation_tol * max(losses[-1], 0.01)
        return int(np.argmin(losses)) + 1, ended

    return _boost(train, settings, label, validation_col, inputs, best)


def fit_with_patience(
    rows: DataFrame,
    validation_col: str,
    settings: BoostingSettings = BoostingSettings(),
    patience: int = 50,
    inputs: Sequence[str] = MODEL_INPUTS,
    fit_losses: bool = False,
) -> PointTrees:
    """Boost until ``patience`` rounds in a row bring no gain on validation rows; keep the best round.

    With ``fit_losses`` the loss on the rows fitted is measured too.
    """

    def best(losses: list[float]) -> tuple[int, bool]:
        found = best_round(losses, patience)
        return found, len(losses) - found >= patience

    return _boost(rows, settings, "sales", validation_col, inputs, best, fit_losses)


def loss_per_round(model: PointTrees, df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, label: str = "sales") -> list[float]:
    """The model's mean squared loss on ``df`` using only the first 1, 2, ... rounds."""
    names = [f"round_{k}" for k in range(len(model.trees.roots))]
    scored = add_predictions(df, model.trees.predict_rounds, inputs, names)
    return list(scored.agg(*[F.avg((F.col(label) - F.col(n)) ** 2) for n in names]).first())
