"""Fixed-point numbers with two decimal places, stored as integer hundredths.

Ranks, scores and shares are all published with two decimals. As integers they
compare, multiply and format exactly, and need no decimal arithmetic per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: str, denominator: str) -> Column:
    """Return the ratio of non-negative integer columns in hundredths, half up; null if undefined."""
    return F.expr(
        f"(200L * {numerator} + {denominator}) DIV nullif(2L * {denominator}, 0)"
    )


def percent_half_even(part: str, total: str) -> Column:
    """Compute `part / total * 100` in double precision and round half to even; null if total is 0."""
    return F.expr(f"CAST(rint(try_divide({part}, {total}) * 100) AS BIGINT)")


def hundredths_to_number(hundredths: str) -> Column:
    """Convert integer hundredths to a fractional number, e.g. 57 to 0.57."""
    return F.expr(f"{hundredths} / 100")


def format_hundredths(hundredths: str) -> Column:
    """Format a non-negative value with one decimal place if exact, else two: 0.05, 0.5, 1.0."""
    return F.expr(
        f"""concat(string({hundredths} DIV 100), '.', string({hundredths} DIV 10 % 10),
                   if({hundredths} % 10 = 0, '', string({hundredths} % 10)))"""
    )
