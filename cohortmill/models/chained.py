"""Multiple imputation by chained equations (MICE) with predictive mean matching, and Rubin's rules for pooling."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lit,
    rint,
    sequence,
    struct,
    when,
    xxhash64,
)

from cohortmill.functions.distributions import Z_95
from cohortmill.functions.values import literal_array, flag, fill_null
from cohortmill.models.blocks import Blocks
from cohortmill.models.linear import LeastSquares, Moments
from cohortmill.models.mean_matching import match_donors
from cohortmill.models.terms import Fit, as_terms
from cohortmill.operators.reshape import levels_of, union_all
from cohortmill.operators.sampling import random_order
from cohortmill.runtime import run_concurrently, materialize, create_small_dataframe

_LOG = logging.getLogger(__name__)

# Numeric variables are min-max scaled to [0, _GRID] and rounded for the regressions. This makes their cross products
# exact, so the coefficients do not depend on partitioning. Predictions use the unrounded values.
_GRID = 2**20

# Chains have converged when no imputed mean changes by more than this fraction of the variable's standard deviation
# plus this many standard errors. The latter allows for the sampling noise of redrawing.
_CONVERGENCE_FRACTION = 0.01
_CONVERGENCE_STD_ERRORS = 3

# Sentinel imputation number for complete rows that are stored once and shared by all imputations.
ALL_IMPUTATIONS = 0

# Cross-product matrices of all encoded variables, keyed by imputation number and missingness pattern.
CrossProducts = Mapping[tuple[int, int], np.ndarray]


def impute_chained(
    rows: DataFrame,
    targets: Sequence[str],
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    *,
    versions: int = 5,
    max_sweeps: int = 50,
    n_donors: int = 5,
    seed: int = 1,
    key: str = "patid",
    repeat_complete: bool = True,
) -> DataFrame:
    """Impute the targets, returning one row per key and imputation ``imp``, with ``<target>_imputed`` flags.

    Each sweep predicts every target in turn from the other targets and the predictors, with coefficients drawn from
    their posterior, and fills each missing value from one of the donor rows with the nearest prediction. A null
    predictor is treated as its own category. A target that is never observed stays null.

    Complete rows are identical in all imputations. Without ``repeat_complete`` they appear once, as ``ALL_IMPUTATIONS``.
    """
    data = _CodedRows.of(rows, key, targets, numeric, categorical)
    chains = _ImputationChains(data, versions, n_donors, seed)
    complete = (
        chains.per_version(data.complete)
        if repeat_complete
        else _tag_all_imputations(data.complete)
    )
    imputed = complete.unionByName(chains.run(max_sweeps))
    values = [
        col(f"y{i}").cast(rows.schema[name].dataType).alias(name)
        for i, name in enumerate(targets)
    ]
    flags = [
        flag(_is_missing(i)).alias(f"{name}_imputed") for i, name in enumerate(targets)
    ]
    return imputed.select(col("key").alias(key), "imp", *values, *flags)


def pool_fits(spark: SparkSession, fits: Sequence[Fit]) -> DataFrame:
    """Pool the fits of one model across imputed datasets using Rubin's rules."""
    estimates = np.array([fit.estimates for fit in fits])
    estimate = estimates.mean(axis=0)
    between_var = estimates.var(axis=0, ddof=1)
    within_var = np.mean([fit.std_errors**2 for fit in fits], axis=0)
    std_error = np.sqrt(within_var + (1 + 1 / len(fits)) * between_var)
    columns = {
        "estimate": estimate,
        "within_var": within_var,
        "between_var": between_var,
        "std_error": std_error,
        "ci_low": estimate - Z_95 * std_error,
        "ci_high": estimate + Z_95 * std_error,
    }
    records = [
        {
            "term": term.name,
            "n": fits[0].n,
            **{name: float(values[j]) for name, values in columns.items()},
        }
        for j, term in enumerate(fits[0].terms)
    ]
    return create_small_dataframe(
        spark,
        records,
        f"term string, n bigint, {', '.join(f'{name} double' for name in columns)}",
    )


def _tag_all_imputations(rows: DataFrame) -> DataFrame:
    return rows.withColumn("imp", lit(ALL_IMPUTATIONS))


def _is_missing(target: int) -> Column:
    return getbit("gaps", lit(target)) == 1


@dataclass(frozen=True)
class _CodedRows:
    """Materialized rows with the key, a missing-target bitmask ``gaps``, the targets y0, y1, ... and the predictors.

    ``profiles`` counts the complete rows by distinct values. ``codes`` encodes each variable as a number, targets
    first. A variable with ``levels`` is categorical, and is encoded as its 1-based level index, or 0 for null.
    """

    complete: DataFrame
    profiles: DataFrame
    incomplete: DataFrame
    codes: list[Column]
    levels: list[int | None]
    fillable: list[int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        targets: Sequence[str],
        numeric: Sequence[str],
        categorical: Sequence[str],
    ) -> "_CodedRows":
        """Encode the variables and materialize the rows."""
        stat_cols = [
            struct(count(c), F.min(c), F.max(c), avg(c)).alias(c)
            for c in [*targets, *numeric]
        ]
        level_queries = [partial(levels_of, rows, name) for name in categorical]
        stats, *levels = run_concurrently(
            rows.sparkSession, rows.agg(count("*"), *stat_cols).first, *level_queries
        )
        n_rows = stats[0]
        n_observed = {name: stats[name][0] for name in [*targets, *numeric]}

        def scale_to_grid(name: str, value_col: str) -> Column:
            _, low, high, mean = stats[name]
            if low == high:
                return lit(0)
            step = (high - low) / _GRID
            return fill_null(
                (col(value_col).cast("double") - low) / step, round((mean - low) / step)
            )

        predictors = [scale_to_grid(name, name) for name in numeric]
        predictors += [
            flag(col(name).isNull()) for name in numeric if n_observed[name] < n_rows
        ]
        level_counts = [None] * (len(targets) + len(predictors)) + [
            len(col_levels) for col_levels in levels
        ]
        for name, col_levels in zip(categorical, levels):
            predictors.append(
                coalesce(
                    *[when(col(name) == v, i) for i, v in enumerate(col_levels, 1)],
                    lit(0),
                )
            )
        encoded = materialize(
            rows.select(
                col(key).alias("key"),
                sum(
                    flag(col(name).isNull()) * 2**i for i, name in enumerate(targets)
                ).alias("gaps"),
                *[
                    col(name).cast("double").alias(f"y{i}")
                    for i, name in enumerate(targets)
                ],
                *[predictor.alias(f"x{j}") for j, predictor in enumerate(predictors)],
            )
        )
        codes = [scale_to_grid(name, f"y{i}") for i, name in enumerate(targets)]
        codes += [col(f"x{j}") for j in range(len(predictors))]
        imputable = [
            i for i, name in enumerate(targets) if 0 < n_observed[name] < n_rows
        ]
        complete = encoded.filter("gaps = 0")
        profiles = materialize(complete.groupBy(*complete.columns[2:]).count())
        return cls(
            complete,
            profiles,
            encoded.filter("gaps > 0"),
            codes,
            level_counts,
            imputable,
        )

    def products(self, rows: DataFrame) -> CrossProducts:
        """Compute the cross products for the regressions of all targets and imputations in a single pass."""
        encoded = rows.select(
            "imp",
            "gaps",
            *[rint(code).alias(f"code{j}") for j, code in enumerate(self.codes)],
        )
        return Blocks(encoded).summarise(
            partial(_exact_cross_products, levels=self.levels)
        )

    def prediction(self, target: int, slopes: np.ndarray) -> Column:
        """Return a target's linear prediction from all other variables, given one row of slopes per imputation."""
        prediction, column = lit(0.0), 0
        for j, (code, n_levels) in enumerate(zip(self.codes, self.levels)):
            if n_levels is not None:
                level_effects = np.pad(
                    slopes[:, column : column + n_levels], ((0, 0), (1, 0))
                )
                prediction += literal_array(level_effects.ravel())[
                    (col("imp") - 1) * (n_levels + 1) + code
                ]
                column += n_levels
            elif j != target:
                prediction += literal_array(slopes[:, column])[col("imp") - 1] * code
                column += 1
        return prediction


@dataclass(frozen=True)
class _ImputationChains:
    """One chain per imputation. Each chain's state is a copy of the incomplete rows; complete rows are shared."""

    data: _CodedRows
    versions: int
    nearest: int
    seed: int

    def per_version(self, rows: DataFrame) -> DataFrame:
        """Replicate the rows once per imputation."""
        return rows.withColumn("imp", explode(sequence(lit(1), lit(self.versions))))

    def run(self, max_sweeps: int) -> DataFrame:
        """Run the chains until they converge or reach ``max_sweeps``, and return the final state."""
        data = self.data
        state = self.per_version(self.data.incomplete)
        if not data.fillable:
            return state
        cross_products = data.products(
            _tag_all_imputations(data.complete).unionByName(state)
        )
        if len(data.fillable) == 1:
            # With a single target the predictors never change, so the first draw is from the stationary distribution.
            return self._redraw(state, cross_products, data.fillable[0], 1)
        for sweep in range(1, max_sweeps + 1):
            previous = cross_products
            for target in data.fillable:
                state = self._redraw(state, cross_products, target, sweep)
                cross_products = cross_products | data.products(state)
            if sweep > 1 and all(
                self._is_stable(previous, cross_products, target)
                for target in data.fillable
            ):
                _LOG.info("chained imputation was stable after %d sweeps", sweep)
                return state
        _LOG.warning(
            "chained imputation was not seen to be stable after %d sweeps", max_sweeps
        )
        return state

    def _redraw(
        self, state: DataFrame, cross_products: CrossProducts, target: int, sweep: int
    ) -> DataFrame:
        slopes = np.array(
            [
                self._draw_slopes(cross_products, imp, target, sweep)
                for imp in range(1, self.versions + 1)
            ]
        )
        pool = col("imp").alias("pool")
        prediction = self.data.prediction(target, slopes).alias("prediction")
        random_key = random_order(
            "key", self.seed, col("imp"), f"target {target}, sweep {sweep}"
        ).alias("lot")
        observed = state.filter(~_is_missing(target))
        value = col(f"y{target}").alias("value")
        donors = union_all(
            [self.per_version(self.data.profiles), observed.withColumn("count", lit(1))]
        )
        matched = match_donors(
            donors.select(
                pool, prediction, xxhash64(*donors.columns).alias("lot"), value, "count"
            ),
            state.filter(_is_missing(target)).select(
                pool, prediction, random_key, struct(*state.columns).alias("row")
            ),
            self.nearest,
        )
        imputed = (
            matched.select("row.*", "value")
            .withColumn(f"y{target}", col("value"))
            .drop("value")
        )
        return materialize(observed.unionByName(imputed))

    def _draw_slopes(
        self, cross_products: CrossProducts, imputation: int, target: int, sweep: int
    ) -> np.ndarray:
        """Draw the target's regression slopes from their posterior. The intercept does not affect donor matching."""
        observed = _moments(cross_products, imputation, target, lacking=False)
        order = [j for j in range(len(observed.mean)) if j != target] + [target]
        reordered = Moments(
            observed.n, observed.mean[order], observed.scatter[np.ix_(order, order)]
        )
        fit = LeastSquares.solve(as_terms(map(str, order[:-1])), reordered).fit
        slopes = fit.coefficients[1:].copy()
        has_variance = fit.std_errors[1:] > 0
        if has_variance.any():
            rng = np.random.default_rng([self.seed, imputation, target, sweep])
            cholesky_factor = np.linalg.cholesky(
                fit.covariance[1:, 1:][np.ix_(has_variance, has_variance)]
            )
            inflation = math.sqrt(fit.residual_df / rng.chisquare(fit.residual_df))
            slopes[has_variance] += (
                inflation * cholesky_factor @ rng.standard_normal(has_variance.sum())
            )
        return slopes

    def _is_stable(
        self, previous: CrossProducts, current: CrossProducts, target: int
    ) -> bool:
        imputations = range(1, self.versions + 1)
        old, new = (
            [_moments(products, imp, target, lacking=True) for imp in imputations]
            for products in (previous, current)
        )
        mean_change = abs(
            np.mean([b.mean[target] - a.mean[target] for a, b in zip(old, new)])
        )
        observed = _moments(current, 1, target, lacking=False)
        std_dev = math.sqrt(observed.scatter[target, target] / observed.n)
        return mean_change <= std_dev * (
            _CONVERGENCE_FRACTION
            + _CONVERGENCE_STD_ERRORS * math.sqrt(2 / (new[0].n * self.versions))
        )


def _exact_cross_products(
    block: np.ndarray, levels: Sequence[int | None]
) -> CrossProducts:
    """Compute cross products from (imp, gaps, *codes) rows, with a leading intercept and one-hot encoded levels."""
    imputation, pattern, *codes = block.T.astype(np.int64)
    terms = [
        code if n is None else code == np.arange(1, n + 1)[:, None]
        for code, n in zip(codes, levels)
    ]
    design = np.vstack([np.ones_like(pattern), *terms])
    groups = imputation << 32 | pattern
    parts = {
        divmod(group, 2**32): design.compress(groups == group, axis=1)
        for group in np.unique(groups).tolist()
    }
    return {group: (part @ part.T).astype(object) for group, part in parts.items()}


def _moments(
    cross_products: CrossProducts, imputation: int, target: int, lacking: bool
) -> Moments:
    """Compute moments over an imputation's rows where the target was missing (if ``lacking``) or else observed."""
    total = sum(
        part
        for (imp, pattern), part in cross_products.items()
        if imp in (imputation, ALL_IMPUTATIONS) and pattern >> target & 1 == lacking
    )
    n, sums = total[0, 0], total[0, 1:]
    return Moments(
        n,
        (sums / n).astype(float),
        ((n * total[1:, 1:] - np.outer(sums, sums)) / n).astype(float),
    )
