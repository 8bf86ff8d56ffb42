"""Aggregate expressions that safely handle empty, small and constant groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null when the total is 0."""
    return F.try_divide(part * 100.0, total)


def has_multiple_values(value: Column) -> Column:
    """Return whether a group has at least two distinct values.

    Merging partial variances of a constant column can give a small positive rounding error, so
    checking for zero variance is unreliable.
    """
    return F.min(value) < F.max(value)


def _zero_if_constant(value: Column, statistic: Column, least_count: int) -> Column:
    return F.when(
        F.count(value) >= least_count,
        F.when(has_multiple_values(value), statistic).otherwise(0.0),
    )


def sample_std(value: Column) -> Column:
    """Return the sample standard deviation: exactly 0 if constant, null for fewer than two values."""
    return _zero_if_constant(value, F.stddev_samp(value), least_count=2)


def sample_skewness(value: Column) -> Column:
    """Return bias-corrected skewness: 0 if constant, null for fewer than three values."""
    n = F.count(value).cast("double")
    corrected = F.try_divide(F.skewness(value) * F.sqrt(n * (n - 1)), n - 2)
    return _zero_if_constant(value, corrected, least_count=3)


def sample_kurtosis(value: Column) -> Column:
    """Return bias-corrected excess kurtosis: 0 if constant, null for fewer than four values."""
    n = F.count(value).cast("double")
    corrected = F.try_divide(
        ((n + 1) * F.kurtosis(value) + 6) * (n - 1), (n - 2) * (n - 3)
    )
    return _zero_if_constant(value, corrected, least_count=4)


def pearson_corr(x: Column, y: Column) -> Column:
    """Return Pearson's r, or null if either column is constant. Inputs must not contain nulls.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.when(F.abs(r) > 1, F.signum(r)).otherwise(r),
    )


def regression_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return metrics keyed by name: ``rmse``, ``mae``, ``r2``, ``mape``, ``rmsle`` and ``bias``.

    R-squared is null when the actual values are constant, MAPE skips actual values of 0, and RMSLE
    clips negative predictions to 0 first.
    """
    error = predicted - actual
    mse = F.avg(error * error)
    log_error = F.log1p(F.when(predicted < 0, 0.0).otherwise(predicted)) - F.log1p(
        actual
    )
    return {
        "rmse": F.sqrt(mse),
        "mae": F.avg(F.abs(error)),
        "r2": F.when(
            has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ),
        "mape": F.avg(F.abs(F.try_divide(error, actual))) * 100,
        "rmsle": F.sqrt(F.avg(log_error * log_error)),
        "bias": F.avg(error),
    }
