"""Numerically safe ratios, rounding and confidence intervals, using exact arithmetic where precision matters."""

from holdfast.functions.sql import literal

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.959963984540054


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return f"IF(({denominator}) > 0, ({numerator}) / ({denominator}), 0D)"


def divide_hundredths(numerator: str, denominator: str) -> str:
    """Divide an integer number of hundredths by a count, rounding half up to two decimals in integer arithmetic."""
    return (
        f"((2 * ({numerator}) + {denominator}) div nullif(2 * {denominator}, 0)) / 100D"
    )


def ceil_percent_of(count: str, percent: int) -> str:
    return f"(({count} * {percent} + 99) div 100)"


def sigmoid(expression: str) -> str:
    return f"1D / (1D + exp(-({expression})))"


def wilson_interval(successes: str, trials: str, z: float = Z_95) -> tuple[str, str]:
    """Return the lower and upper Wilson score bounds of a proportion, which remain reliable for rare outcomes."""
    z_squared = literal(z * z)
    center = f"({successes} + {z_squared} / 2)"
    margin = f"{literal(z)} * sqrt({successes} * (1 - {successes} / {trials}) + {z_squared} / 4)"
    return (
        f"IF({successes} = 0, 0D, ({center} - {margin}) / ({trials} + {z_squared}))",
        f"IF({successes} = {trials}, 1D, ({center} + {margin}) / ({trials} + {z_squared}))",
    )
