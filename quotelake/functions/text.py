"""Text column functions: strict numbers and symbol cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode rules (tabs, newlines, no-break
# spaces and the like, not only the ASCII space that ``trim`` removes).
EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain decimal number: optional sign, digits with an optional fraction (or
# a point and digits), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY = r"(?i)^[+-]?inf(inity)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_col(c), EDGE_SPACE, "")


def coerce_number(c) -> Column:
    """Read provider text as a double the strict way.

    Decimal and exponent forms parse, ``inf``/``infinity`` give infinities;
    anything else (``x``, ``-``, ``n/a``, ``12,34``, ``NaN``, ``1d``, ``0x1p3``)
    gives null instead of an error. A bare cast would accept some of those.
    """
    text = strip_space(c)
    return (
        F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
        .when(
            text.rlike(INFINITY),
            F.when(text.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def nan_to_null(c) -> Column:
    """NaN becomes SQL null, so it cannot spread through sums and averages."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))
