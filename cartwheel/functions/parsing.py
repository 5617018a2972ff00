"""Strict parsers for the text columns of the raw extracts.

Both return null for anything they do not accept, so a bad value never fails a job
and never removes a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Wall-clock times are exported exactly as yyyy-MM-dd HH:mm:ss, with no zone.
WALLCLOCK_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

#: Money: optional minus, digits, optionally a dot and one or two digits, surrounded by
#: optional white space.  Group 1 is the number itself.
MONEY_PATTERN = r"\A\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*\z"

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c: Column | str) -> Column:
    """Text of exactly ``yyyy-MM-dd HH:mm:ss`` naming a real time -> ``timestamp_ntz``.

    The shape check keeps the cast from accepting looser forms (date only, padding,
    fractions); the cast itself rejects impossible dates such as 2017-02-30.
    """
    c = _col(c)
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def parse_money(c: Column | str) -> Column:
    """Money text -> exact ``decimal(18,2)``; null when the text is not a plain amount."""
    c = _col(c)
    return F.when(c.rlike(MONEY_PATTERN),
                  F.regexp_extract(c, MONEY_PATTERN, 1).try_cast(MONEY_TYPE))
