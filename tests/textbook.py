"""Naive single-machine reference implementations used to validate the distributed statistics."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tests.support import read_table

Z_95 = 1.959964
AGE = "age_at_dx_date1"


def patients(release: str) -> pd.DataFrame:
    """Load the analytic set indexed by patid and add the standard derived columns."""
    pdf = read_table(release, "analytic_set").set_index("patid").sort_index()
    return pdf.assign(
        sex_f=(pdf.sex == "F") * 1,
        time=(pd.to_datetime(pdf.outcome_date) - pd.to_datetime(pdf.dx_date1)).dt.days,
        status=pdf.outcome_status,
        rgs_weak=~pdf.rgs.str.strip(" ").isin(["Fair", "Strong"]) * 1,
        speech_abn=(pdf.speech.str.strip(" ") != "Normal") * 1,
    )


def build_design_matrix(pdf: pd.DataFrame, columns: list[str]) -> np.ndarray:
    """Build a design matrix with an intercept followed by the given columns."""
    return np.column_stack([np.ones(len(pdf)), pdf[columns].to_numpy(float)])


def _upper_tail(
    log_density: Callable[[np.ndarray], np.ndarray], statistic: float
) -> float:
    """Integrate a density above a positive statistic using Simpson's rule on a log scale."""
    log_grid, step = np.linspace(
        math.log(statistic), math.log(statistic) + 80, 400_001, retstep=True
    )
    integrand = np.exp(log_density(np.exp(log_grid)) + log_grid)
    return (
        step
        / 3
        * (
            integrand[0]
            + integrand[-1]
            + 4 * integrand[1::2].sum()
            + 2 * integrand[2:-1:2].sum()
        )
    )


def chi_square_p(statistic: float, dof: float) -> float:
    """Return the upper-tail p-value of a chi-square statistic."""
    log_normalizer = dof / 2 * math.log(2) + math.lgamma(dof / 2)
    return (
        _upper_tail(
            lambda x: (dof / 2 - 1) * np.log(x) - x / 2 - log_normalizer, statistic
        )
        if statistic > 1e-20
        else 1.0
    )


def f_p(statistic: float, dof1: float, dof2: float) -> float:
    """Return the upper-tail p-value of an F statistic."""
    a, b = dof1 / 2, dof2 / 2
    log_normalizer = (
        a * math.log(a / b) - math.lgamma(a) - math.lgamma(b) + math.lgamma(a + b)
    )
    if statistic < 1e-20:
        return 1.0
    return _upper_tail(
        lambda x: (a - 1) * np.log(x) - (a + b) * np.log1p(a / b * x) + log_normalizer,
        statistic,
    )


def t_p(statistic: float, dof: float) -> float:
    """Return the two-sided p-value of a Student's t statistic."""
    return f_p(statistic**2, 1, dof)


def normal_p(z: float) -> float:
    """Return the two-sided p-value of a z statistic."""
    return math.erfc(abs(z) / math.sqrt(2))


@dataclass
class Estimate:
    """The result of a maximum likelihood fit."""

    beta: np.ndarray
    covariance: np.ndarray
    log_likelihood: float

    @property
    def errors(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def p_values(self) -> list[float]:
        return [normal_p(z) for z in self.beta / self.errors]

    @property
    def aic(self) -> float:
        return 2 * len(self.beta) - 2 * self.log_likelihood


def expit(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def logistic(x: np.ndarray, y: pd.Series, offset: np.ndarray | float = 0.0) -> Estimate:
    """Fit a logistic regression by iteratively reweighted least squares."""
    y = np.asarray(y, float)
    eta = np.log((y + 0.5) / (1.5 - y))
    for _ in range(25):
        p = expit(eta)
        w = p * (1 - p)
        beta = np.linalg.solve(x.T * w @ x, x.T @ (w * (eta - offset) + y - p))
        eta = x @ beta + offset
    return Estimate(
        beta,
        np.linalg.inv(x.T * w @ x),
        float(np.log(np.where(y == 1, p, 1 - p)).sum()),
    )


def fit_logistic_probabilities(
    pdf: pd.DataFrame, columns: list[str], label: str = "mort_1yr"
) -> pd.Series:
    """Return fitted logistic regression probabilities. Rows with identical predictors tie exactly."""
    x = build_design_matrix(pdf, columns)
    return pd.Series(expit((x * logistic(x, pdf[label]).beta).sum(axis=1)), pdf.index)


def auc(labels: pd.Series, scores: pd.Series) -> tuple[float, float]:
    """Compute the ROC AUC and DeLong's standard error from all positive-negative pairs."""
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    concordance = (np.sign(score_diffs) + 1) / 2
    return concordance.mean(), math.hypot(
        *(pd.Series(concordance.mean(axis=axis)).sem() for axis in (0, 1))
    )


def compute_efron_terms(
    pdf: pd.DataFrame,
    covariates_at: Callable,
    beta: np.ndarray,
    weights: np.ndarray | None = None,
) -> tuple:
    """Accumulate the log partial likelihood, score, information and per-subject score residuals over events."""
    time = pdf.time.to_numpy()
    status = pdf.status.to_numpy()
    weights = np.ones(len(pdf)) if weights is None else weights
    log_likelihood = 0.0
    information = 0.0
    residuals = np.zeros((len(pdf), len(beta)))
    for t in np.unique(time[status == 1]):
        x = covariates_at(t)
        event_mask = (time == t) & (status == 1)
        n_events = event_mask.sum()
        mean_weight = weights[event_mask].mean()
        log_likelihood += weights[event_mask] @ x[event_mask] @ beta
        for k in range(n_events):
            risk_scores = np.exp(x @ beta) * ((time >= t) - event_mask * k / n_events)
            risk_weights = weights * risk_scores / (weights @ risk_scores)
            centred = x - risk_weights @ x
            log_likelihood -= mean_weight * math.log(weights @ risk_scores)
            information = (
                information + mean_weight * (centred.T * risk_weights) @ centred
            )
            residuals += (
                event_mask / n_events
                - mean_weight * risk_scores / (weights @ risk_scores)
            )[:, None] * centred
    return log_likelihood, weights @ residuals, information, residuals


def fit_cox(
    pdf: pd.DataFrame,
    columns: list[str],
    weight: str | None = None,
    cluster: str | None = None,
) -> Estimate:
    """Fit a Cox model with Efron's method for ties. Weighted fits use the sandwich covariance estimator."""
    x = (pdf[columns] - pdf[columns].mean()).to_numpy(float)
    weights = pdf[weight].to_numpy() if weight else None
    beta = np.zeros(len(columns))
    for damping in [0.5] * 4 + [1.0] * 7:
        log_likelihood, score, information, residuals = compute_efron_terms(
            pdf, lambda _: x, beta, weights
        )
        beta = beta + damping * np.linalg.solve(information, score)
    covariance = np.linalg.inv(information)
    if weight:
        influence = pd.DataFrame(weights[:, None] * residuals @ covariance, pdf.index)
        influence = (
            influence.groupby(pdf[cluster]).sum() if cluster else influence
        ).to_numpy()
        covariance = influence.T @ influence
    return Estimate(beta, covariance, log_likelihood)


def aft_log_likelihood(
    pdf: pd.DataFrame, columns: list[str], distribution: str, parameters: np.ndarray
) -> float:
    """Evaluate the log-likelihood of an accelerated failure time model at (coefficients, log scale)."""
    x = build_design_matrix(pdf, columns)
    time = pdf.time.to_numpy()
    scale = 1.0 if distribution == "exponential" else math.exp(parameters[-1])
    z = (np.log(time) - x @ parameters[: x.shape[1]]) / scale
    if distribution == "lognormal":
        density = np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        survival = np.vectorize(math.erfc)(z / math.sqrt(2)) / 2
    elif distribution == "loglogistic":
        density = expit(z) * expit(-z)
        survival = expit(-z)
    else:
        density = np.exp(z - np.exp(z))
        survival = np.exp(-np.exp(z))
    return float(
        np.log(np.where(pdf.status == 1, density / (scale * time), survival)).sum()
    )


def numerical_gradient(
    func: Callable, point: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Approximate the gradient at a point using central differences."""
    return np.array(
        [
            (func(point + delta) - func(point - delta)) / (2 * h)
            for delta, h in zip(np.diag(steps), steps)
        ]
    )


def anova_sums_of_squares(values: pd.Series, groups: pd.Series) -> tuple[float, float]:
    """Return the between-group and within-group sums of squares."""
    means = values.groupby(groups).transform("mean")
    return ((means - values.mean()) ** 2).sum(), ((values - means) ** 2).sum()


def kruskal_wallis_h(values: pd.Series, groups: pd.Series) -> float:
    """Return the tie-corrected Kruskal-Wallis H statistic."""
    n = len(values)
    ranks = values.rank().groupby(groups)
    tie_counts = values.value_counts().to_numpy(float)
    uncorrected_h = 12 / (n * (n + 1)) * (
        ranks.sum() ** 2 / ranks.count()
    ).sum() - 3 * (n + 1)
    return uncorrected_h / (1 - (tie_counts**3 - tie_counts).sum() / (n**3 - n))
