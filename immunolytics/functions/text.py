"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_range(lo: Column | str, hi: Column | str) -> Column:
    """Two integers as 'lo:hi' text, NULL when either bound is NULL."""
    lo = F.col(lo) if isinstance(lo, str) else lo
    hi = F.col(hi) if isinstance(hi, str) else hi
    return F.concat(lo.cast("string"), F.lit(":"), hi.cast("string"))


def city_of(address: Column | str) -> Column:
    """Upper-cased last word of an address, after trimming spaces at both ends."""
    address = F.col(address) if isinstance(address, str) else address
    return F.upper(F.regexp_extract(F.trim(address), r"(\S+)$", 1))
