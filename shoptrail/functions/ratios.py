"""Ratios of counts with exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Divide two count columns, returning a decimal rounded half-up; null if ``denominator`` is 0.

    Uses integer division because floating-point error can round a halfway value the wrong way.
    """
    dividend = f"cast({numerator} AS decimal(19, 0)) * {2 * 10**scale} + {denominator}"
    return F.expr(
        f"(({dividend}) DIV nullif(2 * {denominator}, 0)) * {10**-scale:.{scale}f}"
    )
