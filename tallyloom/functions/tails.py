"""Tail probabilities as column expressions, using the Commons Math library bundled with Spark.

Upper tails are computed directly, because ``1 - CDF`` would lose all precision for the
very small p-values that large samples produce.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exists,
    isnull,
    lit,
    nanvl,
    reflect,
    try_divide,
    when,
)

NORMAL_975 = 1.959963985
SIGNIFICANCE_LEVEL = 0.05
MIN_REPORTED_VALUE = 1e-300

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def flush_to_zero(value: Column) -> Column:
    """Replace values below ``MIN_REPORTED_VALUE`` with 0, as they are too small to be numerically reliable."""
    return when(value < MIN_REPORTED_VALUE, 0.0).otherwise(value)


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = reflect(
        lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), lit(method), *double_args
    ).cast("double")
    return when(
        ~exists(array(*double_args), isnull), flush_to_zero(nanvl(result, lit(None)))
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value for a chi-square statistic."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", dof / 2.0, statistic / 2.0
    )


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value for ``z`` under the standard normal distribution."""
    return _call_special_function("Erf", "erfc", F.abs(z) / 2.0**0.5)


def f_p_value(statistic: Column, dof: Column, residual_dof: Column) -> Column:
    """Return the upper-tail p-value for an F statistic."""
    beta_x = try_divide(residual_dof, residual_dof + dof * statistic)
    return _call_special_function(
        "Beta", "regularizedBeta", beta_x, residual_dof / 2.0, dof / 2.0
    )


def t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value for ``t`` under Student's t distribution."""
    return f_p_value(t * t, lit(1.0), dof)


def t_quantile(spark: SparkSession, probability: float, dof: int) -> float:
    """Return the quantile (inverse CDF) of Student's t distribution at the given probability."""
    distribution = getattr(
        spark._jvm, "org.apache.commons.math3.distribution.TDistribution"
    )(float(dof), 1e-13)
    return distribution.inverseCumulativeProbability(probability)


def significance_star(p_value: Column) -> Column:
    """Return '*' if significant at the 5% level and '' otherwise. Nulls are preserved."""
    return when(p_value < SIGNIFICANCE_LEVEL, "*").when(p_value.isNotNull(), "")
