"""Minimum-covariance-determinant estimates for many groups at once, in built-in functions only.

The estimate is the mean and covariance of the share of a group's points whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): take
the points nearest to the current estimate, and estimate again from those. The steps start both
from all points and from the median, and the start that ends with the smaller determinant wins.

A step is one pass over all points. It sums their moments by thin shells of distance, so a group of
any size is reduced to some hundred rows before the nearest share is chosen. The estimates stay in
a table, with the covariance as its Cholesky factor, so there may be any number of groups.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize

# Within a shell, squared distances differ by about 3%.
_SHELLS_PER_LOG_UNIT = 32
_LOG_DET_TOLERANCE = 0.05


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chi-square distribution function, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    logs = (
        (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
        for n in range(1000)
    )
    return sum(map(math.exp, logs))


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value below which this share of a chi-square distribution lies."""
    low, high = 0.0, 1000.0
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def fit_estimates(
    points: DataFrame,
    noise: Sequence[float],
    support: float = 0.75,
    max_steps: int = 10,
) -> DataFrame:
    """One estimate per ``group`` of a stored table with an ``id`` and a ``point`` array.

    ``support`` is the share of each group that the estimate rests on. ``noise`` gives each
    coordinate a deviation that is added to the estimated one, so that the covariance can be
    inverted even where most points agree exactly.
    """
    estimates = materialize(_initial_estimates(points, noise))
    for _ in range(max_steps):
        estimates = materialize(
            _run_concentration_step(points, estimates, noise, support)
        )
        if estimates.filter(F.col("gain") > _LOG_DET_TOLERANCE).isEmpty():
            break
    best = F.min_by(
        F.struct("centre", "factor", "log_det"), F.struct("log_det", "start")
    )
    return materialize(
        estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")
    )


def with_distance(
    points: DataFrame, estimates: DataFrame, dimensions: int
) -> DataFrame:
    """Add the group's estimate and the ``squared_distance`` to it; null if there is none."""
    solved = []
    for i in range(dimensions):
        known = "".join(f" - factor[{i}][{k}] * z{k}" for k in range(i))
        solved.append(f"(point[{i}] - centre[{i}]{known}) / factor[{i}][{i}] AS z{i}")
    axes = [f"z{i}" for i in range(dimensions)]
    squares = F.expr(" + ".join(f"{axis} * {axis}" for axis in axes))
    joined = LookupTable(estimates, ["group"]).join(points, "left", spread_by=["id"])
    return (
        joined.selectExpr("*", *solved)
        .withColumn("squared_distance", squares)
        .drop(*axes)
    )


def _lower_triangle_indices(dimensions: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(dimensions) for j in range(i + 1)]


def _moment_expressions(dimensions: int) -> dict[str, str]:
    """The terms whose means give a mean and a covariance, by column name."""
    firsts = {f"m{i}": f"point[{i}]" for i in range(dimensions)}
    return firsts | {
        f"m{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in _lower_triangle_indices(dimensions)
    }


def _initial_estimates(points: DataFrame, noise: Sequence[float]) -> DataFrame:
    """Per group, the classical estimate and a ball of noise around the median."""
    dimensions = len(noise)
    means = [
        F.expr(f"avg({term}) AS {name}")
        for name, term in _moment_expressions(dimensions).items()
    ]
    # Rounded, the values are few enough for an exact median to be kept as counts.
    medians = [
        F.expr(f"median(round(point[{i}], 2)) AS m{i}") for i in range(dimensions)
    ]
    products = [
        f"m{i} * m{j} AS m{i}_{j}" for i, j in _lower_triangle_indices(dimensions)
    ]
    groups = points.groupBy("group")
    classical = groups.agg(*means).selectExpr("*", "'all' AS start")
    ball = groups.agg(*medians).selectExpr("*", *products, "'median' AS start")
    starts = _factorize(classical.unionByName(ball), noise, inflation=1.0)
    return starts.select(
        "group", "start", "centre", "factor", F.lit(math.inf).alias("log_det")
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, noise: Sequence[float], support: float
) -> DataFrame:
    """The estimates from each group's nearest points, with the ``gain`` in log-determinant."""
    dimensions = len(noise)
    moments = _moment_expressions(dimensions)
    estimate = ["group", "start", "earlier"]
    shell = F.floor(F.log1p("squared_distance") * _SHELLS_PER_LOG_UNIT).alias("shell")
    sums = [F.expr(f"sum({term}) AS {name}") for name, term in moments.items()]
    measured = with_distance(points, estimates, dimensions).withColumnRenamed(
        "log_det", "earlier"
    )
    shells = measured.groupBy(*estimate, shell).agg(F.count("*").alias("n"), *sums)

    # The shell in which the share runs out counts in part, which also settles ties.
    group = Window.partitionBy(*estimate)
    nearer = F.sum("n").over(group.orderBy("shell")) - F.col("n")
    wanted = F.ceil(F.sum("n").over(group) * support) - nearer
    taken = shells.withColumn("part", F.least(wanted / F.col("n"), F.lit(1.0))).filter(
        "part > 0"
    )
    means = [
        F.expr(f"sum(part * {name}) / sum(part * n) AS {name}") for name in moments
    ]

    # The inner share of a normal distribution has less variance than the whole, by this factor.
    inflation = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    fitted = _factorize(taken.groupBy(*estimate).agg(*means), noise, inflation)
    return fitted.selectExpr(
        "group", "start", "centre", "factor", "log_det", "earlier - log_det AS gain"
    )


def _factorize(means: DataFrame, noise: Sequence[float], inflation: float) -> DataFrame:
    """Add the ``centre``, the rows of the Cholesky ``factor`` and the ``log_det`` to moments."""
    axes = range(len(noise))
    entries = []
    for i, j in _lower_triangle_indices(len(noise)):
        rest = f"{inflation}D * (m{i}_{j} - m{i} * m{j})"
        rest += "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        entry = f"sqrt({rest} + {noise[i] ** 2}D)" if i == j else f"({rest}) / l{j}_{j}"
        entries.append(f"{entry} AS l{i}_{j}")
    return means.selectExpr("*", *entries).withColumns(
        {
            "centre": F.array(*[f"m{i}" for i in axes]),
            "factor": F.array(
                *[F.array(*[f"l{i}_{j}" for j in range(i + 1)]) for i in axes]
            ),
            "log_det": 2 * sum(F.log(f"l{i}_{i}") for i in axes),
        }
    )
