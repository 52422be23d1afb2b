"""Money and distances as whole cents.

Statistics are computed on integers so that sums, means and variances are exact
and do not depend on the order rows are added in; rounding to two places then
happens once, half to even, on the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(value: Column) -> Column:
    """``rint(100 * value)`` as BIGINT; NULL, NaN and infinite values give NULL.

    ``rint`` rounds half to even, which is how a two-decimal amount stored as a
    binary double lands on its intended cent.
    """
    x = value.cast("double")
    finite = F.when(F.abs(x) < F.lit(float("inf")), x)
    return F.rint(finite * F.lit(100.0)).cast("bigint")


def round_cents(value: Column) -> Column:
    """Round a value measured in cents to a whole cent (half to even) and
    express it in currency units. ``+ 0.0`` turns ``-0.0`` into ``0.0``."""
    return F.rint(value) / F.lit(100.0) + F.lit(0.0)
