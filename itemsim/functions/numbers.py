"""Reading text as numbers the way the store's legacy SQL did.

The old jobs compared strings with numbers, which cast both sides to double.
These helpers reproduce that reading explicitly, so they never raise under
ANSI mode and never depend on the session's cast rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JVM double literal: optional white space and sign, digits with an optional
# point and exponent, and an optional d/D/f/F type suffix.
JVM_DOUBLE_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\s*$"

# A plain decimal numeral (no type suffix), after trimming.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# White space at the ends of a numeral.
SPACES = " \t\n\x0b\f\r"


def jvm_double(c: Column) -> Column:
    """The double a JVM-style cast reads from ``c``, or NULL when it is not a number."""
    stripped = F.regexp_replace(F.btrim(c, F.lit(SPACES)), "[dDfF]$", "")
    return F.when(c.rlike(JVM_DOUBLE_PATTERN), stripped.try_cast("double"))


def decimal_value(c: Column) -> Column:
    """The value of a decimal numeral after trimming white space, else NULL."""
    t = F.btrim(c, F.lit(SPACES))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def reads_as_one(c: Column) -> Column:
    """True when ``c`` is a decimal numeral equal to 1 ('1', '01', '1.0'); NULL-safe false otherwise."""
    return F.coalesce(decimal_value(c) == F.lit(1.0), F.lit(False))


def integral_key(c: Column) -> Column:
    """A text id read as a number, as a bigint join key; NULL unless the number is integral.

    '103894', ' 103894' and '103894.0' all give 103894, so an equi-join on this
    key matches exactly the rows a numeric comparison with a bigint id would.
    """
    d = jvm_double(c)
    return F.when(
        (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)), F.floor(d).cast("long")
    )
