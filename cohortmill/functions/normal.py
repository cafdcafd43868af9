"""The standard normal distribution for whole columns and arrays."""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, log, signum, sqrt, when

# Numerators and denominators, highest power first, of the quantile in Wichura's algorithm AS 241 (1988).
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        0.0007745450142783414,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-09,
        0.0005475938084995345,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881e-07,
        2.7115555687434876e-05,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-07,
        1.8463183175100548e-05,
        0.0007868691311456133,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)

# Beyond this z the survival function nearly underflows, and its asymptotic series takes over.
_ASYMPTOTIC_THRESHOLD = 35.0


def normal_quantile(p: Column) -> Column:
    """The quantile to double precision; null unless 0 < p < 1."""

    def ratio(polynomials: Sequence[Sequence[float]], x: Column) -> Column:
        above, below = (
            reduce(lambda so_far, term: x * so_far + term, terms)
            for terms in polynomials
        )
        return above / below

    q, r = p - 0.5, sqrt(-log(least(p, 1 - p)))
    in_tail = when(r <= 5, ratio(_TAIL_COEFFICIENTS, r - 1.6)).otherwise(
        ratio(_FAR_TAIL_COEFFICIENTS, r - 5)
    )
    return when(
        F.abs(q) <= 0.425, q * ratio(_CENTRAL_COEFFICIENTS, 0.180625 - q * q)
    ).otherwise(signum(q) * in_tail)


def _log_tail_correction(t: float) -> float:
    z = 3 / t - 3
    return math.log(math.erfc(z / math.sqrt(2)) / (2 * t)) + z * z / 2


# With t = 3/(3 + z), the upper tail is t * exp(f(t) - z^2/2) for an f so smooth that a polynomial gives 13 digits.
_LOG_TAIL_CORRECTION_POLY = Chebyshev.interpolate(
    np.vectorize(_log_tail_correction), 30, [3 / (3 + _ASYMPTOTIC_THRESHOLD), 1]
)


def log_normal_survival(z: np.ndarray) -> np.ndarray:
    """The logarithm of the upper tail, which stays finite however large z is."""
    near = np.minimum(np.abs(z), _ASYMPTOTIC_THRESHOLD)
    far = np.maximum(np.abs(z), _ASYMPTOTIC_THRESHOLD)
    t = 3 / (3 + near)
    series = -np.log(
        math.sqrt(2 * math.pi) * (far + 1 / far - 2 / far**3 + 10 / far**5)
    )
    log_tail = (
        np.where(
            near < _ASYMPTOTIC_THRESHOLD,
            np.log(t) + _LOG_TAIL_CORRECTION_POLY(t),
            series,
        )
        - z * z / 2
    )
    return np.where(z >= 0, log_tail, np.log1p(-np.exp(log_tail)))
