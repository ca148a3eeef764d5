"""Association measures for word pairs.

``c12`` counts the pair, ``c1`` all pairs with its first word, ``c2`` all pairs with its second
word and ``n`` all pairs. PMI is due to Church and Hanks (1990), its normalized form to Bouma
(2009) and the likelihood-ratio test to Dunning (1993).
"""

from pyspark.sql import Column
from pyspark.sql.functions import log, log1p, rint, try_divide, when

_SCORE_SCALE = 1e9


def round_score(score: Column) -> Column:
    """Round to nine decimals, so that floating-point noise does not affect ties or thresholds."""
    # Adding zero converts -0.0 to 0.0.
    return rint(score * _SCORE_SCALE) / _SCORE_SCALE + 0.0


def pmi(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Compute pointwise mutual information, ``ln(c12 * n / (c1 * c2))``; null if ``c12`` is 0."""
    return _log_ratio(n, c12) - (_log_ratio(c1, c12) + _log_ratio(c2, c12))


def npmi(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Compute normalized PMI, ``PMI / -ln(c12 / n)``, in [-1, 1]; null if ``c12`` is 0 or ``n``.

    Words that occur only with each other score exactly 1.
    """
    return 1.0 - try_divide(
        _log_ratio(c1, c12) + _log_ratio(c2, c12), _log_ratio(n, c12)
    )


def log_likelihood_ratio(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """Compute the G-squared statistic for independence in the pair's 2x2 contingency table."""

    def expected_count(row_total: Column, col_total: Column) -> Column:
        return row_total.cast("double") * col_total / n

    def cell_term(
        observed: Column, row_total: Column, col_total: Column, residual: Column
    ) -> Column:
        # Use log1p of the relative residual: dividing large, nearly equal counts loses precision.
        relative_residual = try_divide(residual, expected_count(row_total, col_total))
        return observed * (
            when(observed == 0, 0.0)
            .when(relative_residual > -0.5, log1p(relative_residual))
            .otherwise(log(try_divide(observed, expected_count(row_total, col_total))))
        )

    pair_residual = c12 - expected_count(c1, c2)
    return 2 * (
        cell_term(c12, c1, c2, pair_residual)
        + cell_term(c1 - c12, c1, n - c2, -pair_residual)
        + cell_term(c2 - c12, n - c1, c2, -pair_residual)
        + cell_term(n - c1 - c2 + c12, n - c1, n - c2, pair_residual)
    )


def _log_ratio(total: Column, count: Column) -> Column:
    """Compute ``ln(total / count)`` from the exact integer difference, for precision when close."""
    return log1p(try_divide(total - count, count))
