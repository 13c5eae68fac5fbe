"""Rounding and ratio helpers shared by every job.

Doubles are rounded the way a person reading the figure expects: first to
nine decimal places (which removes binary noise such as 1.00499999... for
1.005), then half away from zero to the wanted number of places.  The work is
done on a DECIMAL(38, 9) value so the result does not depend on how the
double happens to be stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.columns import as_col


def round_half_away(value: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero, after rounding to 9 places.

    Null, NaN and values too large for DECIMAL(38, 9) give null.
    """
    exact = as_col(value).try_cast("decimal(38,9)")
    return F.round(exact, places).cast("double")


def round_doubles(value: Column | str, places: int) -> Column:
    """What :func:`round_half_away` gives for a double, for columns of very many rows.

    Only values near a half, large ones and NaN need the decimal; for the others
    the nearest whole number of 10^-places is the same without it.
    """
    scale = 10.0**places
    scaled = as_col(value) * F.lit(scale)
    off_half = F.abs(F.abs(scaled - F.rint(scaled)) - 0.5) > 1e-5
    # Adding zero turns -0.0 into 0.0, as decimals have no negative zero.
    return F.when((F.abs(scaled) < 1e9) & off_half, F.rint(scaled) / F.lit(scale) + 0.0).otherwise(
        round_half_away(value, places)
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double"))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole, null when whole is 0 or null."""
    return ratio(F.lit(100.0) * as_col(part).cast("double"), whole)
