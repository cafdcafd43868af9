"""Local quadratic regression (LOESS) with tricube weights (Cleveland, 1979), evaluated exactly.

Rows with the same x get the same weight in every fit, so Spark pre-aggregates them to a count, mean and variance. Each
curve is then computed in a single task from its distinct x values.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, var_pop
from pyspark.sql.types import StructType

from cohortmill.runtime import materialize

# With fewer residual degrees of freedom than this, the smoother interpolates the data.
_DOF_TOLERANCE = 1e-9


def local_regression(
    df: DataFrame,
    by: Sequence[str],
    span: float = 0.75,
    points: int = 80,
    max_distinct: int = 20_000,
) -> DataFrame:
    """Smooth ``y`` on ``x`` per group, returning fitted values and standard errors on an even grid over the range of x.

    Each local fit uses the nearest ``span`` fraction of the rows, and is null if they do not determine a quadratic.
    Raises ``ValueError`` if a group has more than ``max_distinct`` distinct x values; round x first to avoid this.
    """
    complete_df = df.select(
        *by, *[col(name).cast("double").alias(name) for name in "xy"]
    ).dropna(subset=["x", "y"])
    agg_exprs = (
        count("*").alias("n"),
        avg("y").alias("mean"),
        var_pop("y").alias("variance"),
    )
    stats_df = materialize(complete_df.groupBy(*by, "x").agg(*agg_exprs))
    if not stats_df.groupBy(*by).count().where(col("count") > max_distinct).isEmpty():
        raise ValueError(
            f"x has more than {max_distinct} distinct values; round it first"
        )

    def smooth_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("x")
        curve = _fit_curve(
            *(group[name].to_numpy() for name in ("x", "n", "mean", "variance")),
            span,
            points,
        )
        keys = {name: pa.repeat(group[name][0], points) for name in by}
        return pa.table(
            keys
            | {
                name: pa.array(values, from_pandas=True)
                for name, values in curve.items()
            }
        )

    curve_schema = StructType.fromDDL(
        "point int, n bigint, x double, fitted double, std_error double"
    )
    return stats_df.groupBy(*by).applyInArrow(
        smooth_group,
        StructType([*(stats_df.schema[name] for name in by), *curve_schema]),
    )


def _fit_curve(
    x: np.ndarray,
    n: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
    span: float,
    points: int,
) -> dict[str, np.ndarray]:
    n_neighbours = math.floor(span * n.sum())
    rss = n @ variance
    residual_dof = 0.0
    for i, x0 in enumerate(x):
        weights = _row_weights(x, n, x0, n_neighbours)
        rss += n[i] * (mean[i] - n * weights @ mean) ** 2
        residual_dof += n[i] * (1 - 2 * weights[i] + n @ weights**2)
    scale = math.sqrt(rss / residual_dof) if residual_dof > _DOF_TOLERANCE else math.nan

    grid = x[0] + (x[-1] - x[0]) * np.arange(points) / max(points - 1, 1)
    weights = np.array([_row_weights(x, n, x0, n_neighbours) for x0 in grid])
    return {
        "point": np.arange(points, dtype=np.int32),
        "n": np.full(points, n.sum()),
        "x": grid,
        "fitted": n * weights @ mean,
        "std_error": scale * np.sqrt(weights**2 @ n),
    }


def _row_weights(
    x: np.ndarray, n: np.ndarray, x0: float, n_neighbours: int
) -> np.ndarray:
    """Return the weight of a single row at each x in the fitted value at ``x0``, or NaN if the fit is not unique."""
    distance = np.abs(x - x0)
    order = np.argsort(distance)
    bandwidth = distance[order[np.searchsorted(np.cumsum(n[order]), n_neighbours)]]
    in_window = distance < bandwidth
    if in_window.sum() < 3:
        return np.full(len(x), math.nan)
    offset = (x[in_window] - x0) / bandwidth
    sqrt_weights = np.sqrt(n[in_window] * (1 - np.abs(offset) ** 3) ** 3)
    q, r = np.linalg.qr(sqrt_weights[:, None] * np.vander(offset, 3, increasing=True))
    weights = np.zeros(len(x))
    weights[in_window] = np.linalg.solve(r, q.T)[0] * sqrt_weights / n[in_window]
    return weights
