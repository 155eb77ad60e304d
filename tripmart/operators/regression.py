"""Grouped OLS and group effects regression, fitted using only aggregations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import join_null_safe
from tripmart.storage.scratch import materialize, release

# Two features are treated as collinear if 1 - r^2 between them is at most this value.
COLLINEARITY_TOLERANCE = 1e-12

# Each grouping is a (columns, regularization strength) pair.
Groupings = Sequence[tuple[Sequence[str], float]]


def fit_grouped_ols(
    df: DataFrame, keys: Sequence[str], target: str, x1_col: str, x2_col: str
) -> DataFrame:
    """Fit ordinary least squares of ``target`` on two features for every group in one pass.

    Returns ``row_count``, ``intercept``, ``first_slope``, ``second_slope`` and ``rmse``. Groups
    with a constant feature or collinear features have no unique solution and are omitted.
    """
    # a, b and y are the feature and target means; two-letter names are covariances.
    moments = (
        df.dropna(subset=[target, x1_col, x2_col])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            ((F.min(x1_col) < F.max(x1_col)) & (F.min(x2_col) < F.max(x2_col))).alias(
                "varies"
            ),
            F.avg(x1_col).alias("a"),
            F.avg(x2_col).alias("b"),
            F.avg(target).alias("y"),
            F.var_pop(x1_col).alias("aa"),
            F.var_pop(x2_col).alias("bb"),
            F.var_pop(target).alias("yy"),
            F.covar_pop(x1_col, x2_col).alias("ab"),
            F.covar_pop(x1_col, target).alias("ay"),
            F.covar_pop(x2_col, target).alias("by"),
        )
    )
    a, b, y = F.col("a"), F.col("b"), F.col("y")
    aa, bb, yy, ab, ay, by = map(F.col, ("aa", "bb", "yy", "ab", "ay", "by"))
    determinant = aa * bb - ab * ab
    first_slope = F.try_divide(ay * bb - by * ab, determinant)
    second_slope = F.try_divide(by * aa - ay * ab, determinant)
    residual_variance = F.greatest(
        yy - first_slope * ay - second_slope * by, F.lit(0.0)
    )
    return moments.filter(
        F.col("varies") & (determinant > COLLINEARITY_TOLERANCE * aa * bb)
    ).select(
        *keys,
        "row_count",
        (y - first_slope * a - second_slope * b).alias("intercept"),
        first_slope.alias("first_slope"),
        second_slope.alias("second_slope"),
        F.sqrt(residual_variance).alias("rmse"),
    )


@dataclass(frozen=True)
class GroupEffects:
    """An additive model: the global mean plus one fitted effect per grouping."""

    training_rows: int
    mean: float
    effects: Sequence[DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Unseen groups contribute an effect of zero.

        Returns an empty DataFrame if the model had no training rows.
        """
        df = df.filter(F.lit(self.training_rows > 0)).withColumn(
            output_col, F.lit(self.mean)
        )
        for effect in self.effects:
            df = (
                join_null_safe(df, effect, effect.columns[:-1], "left")
                .withColumn(
                    output_col, F.col(output_col) + F.coalesce("_effect", F.lit(0.0))
                )
                .drop("_effect")
            )
        return df


def fit_group_effects(
    df: DataFrame, target: Column, groupings: Groupings
) -> GroupEffects:
    """Fit each ``(columns, regularization)`` grouping to the residuals of the previous ones.

    A group's effect is its mean residual, shrunk by adding ``regularization`` zero-residual
    pseudo-observations so that small groups do not overfit. The input is scanned once to aggregate
    by all grouping columns, and the effects remain DataFrames.
    """
    return fit_group_effect_models(df, {"model": (target, groupings)})["model"]


def fit_group_effect_models(
    df: DataFrame, model_specs: Mapping[str, tuple[Column, Groupings]]
) -> dict[str, GroupEffects]:
    """Fit several named ``(target, groupings)`` models in one pass. See ``fit_group_effects``."""
    cols_by_model = {
        name: sorted({column for keys, _ in groupings for column in keys})
        for name, (_, groupings) in model_specs.items()
    }
    all_cols = sorted(set().union(*cols_by_model.values()))
    aggs = (
        F.struct(F.count(target).alias("_rows"), F.sum(target).alias("_sum")).alias(
            f"_of_{name}"
        )
        for name, (target, _) in model_specs.items()
    )
    grouping_sets = [
        list(cols) for cols in dict.fromkeys(map(tuple, cols_by_model.values()))
    ]
    cells = materialize(
        df.groupingSets(grouping_sets, *all_cols).agg(
            F.grouping_id().alias("_set"), *aggs
        )
    )
    models = {}
    for name, (_, groupings) in model_specs.items():
        grouping_id = int(
            "".join(
                "0" if column in cols_by_model[name] else "1" for column in all_cols
            ),
            2,
        )
        model_cells = cells.filter(F.col("_set") == grouping_id).select(
            *cols_by_model[name], f"_of_{name}.*"
        )
        models[name] = _fit_cells(model_cells, groupings)
    release(cells)
    return models


def _fit_cells(cells: DataFrame, groupings: Groupings) -> GroupEffects:
    row_count, target_sum = cells.agg(F.sum("_rows"), F.sum("_sum")).first()
    if not row_count:
        return GroupEffects(0, 0.0, [])

    model = GroupEffects(row_count, target_sum / row_count, [])
    residual_sum = F.sum(F.col("_sum") - F.col("_rows") * F.col("_fitted"))
    for keys, regularization in groupings:
        effect = (
            model.predict(cells, "_fitted")
            .groupBy(*keys)
            .agg((residual_sum / (F.sum("_rows") + regularization)).alias("_effect"))
        )
        model = GroupEffects(
            row_count, model.mean, [*model.effects, materialize(effect)]
        )
    return model
