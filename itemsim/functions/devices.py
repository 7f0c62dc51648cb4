"""Device id validity rule of the store's client logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from itemsim.functions.numbers import jvm_double

DEVICE_ID_LENGTH = 15


def valid_device(c: Column) -> Column:
    """True when the id has exactly 15 characters and, with every '0' removed,
    reads as a number greater than 0 (a trailing d/f type suffix is accepted,
    as the JVM's double parser does).  NULL ids are invalid."""
    without_zeros = F.regexp_replace(c, "0", "")
    return F.coalesce(
        (F.length(c) == DEVICE_ID_LENGTH) & (jvm_double(without_zeros) > F.lit(0.0)),
        F.lit(False),
    )
