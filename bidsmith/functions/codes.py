"""Column functions that turn raw auction fields into model features.

All comparisons are exact and case-sensitive with no trimming, so that dirty
upstream spellings (``wifi``, ``' WIFI'``) fall into the catch-all code rather
than being silently merged.  Every function returns a JVM-side Column, so the
whole feature projection stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Auction types, coded 0, 1, 2 in this order; anything else is 3.
AUCTION_TYPES = ["First place price", "Second place price", "Fixed price"]
# Connection types, coded 0, 1, 2 in this order; anything else is 3.
CONNECTION_TYPES = ["UNKNOWN", "WIFI", "3G"]
# Inventory types, coded 0 to 3 in this order (the last is the string 'None'); anything else is 4.
INVENTORY_TYPES = ["Video", "Display", "VideoAndDisplay", "None"]
# IAB location types, coded 0, 1, 2 in this order; anything else is 3.
LOCATION_TYPES = ["GPS/Location Services", "IP Address", "User provided"]
# Bid response statuses, coded 0 to 11 in this order; any other string has no code (NULL).
RESPONSE_STATUSES = [
    "Won", "BelowFloorPrice", "LostOnPrice", "BlockedOnCampaign", "BlockedOnCreative",
    "BlockedCategory", "BlockedOnCreativeAttribute", "HTTPError", "Timeout", "NoBid", "Capped",
    "InvalidResponse",
]

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

# Integer part of a trimmed number such as ' 25 ', '25.7' or '-3'; anything else is junk.
AGE_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_of(c: Column | str, values: Sequence[str], default: int | None) -> Column:
    """Position of `c` in `values` (exact match); `default` otherwise, NULL included."""
    c = _col(c)
    expr = None
    for i, v in enumerate(values):
        expr = F.when(c == F.lit(v), F.lit(i)) if expr is None else expr.when(c == F.lit(v), F.lit(i))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr.cast("int")


def event_time(ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp, keeping the fraction of a second."""
    return F.timestamp_millis(_col(ms))


def event_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MS_PER_DAY)).cast("int"))


def calendar_features(ms: Column | str) -> dict[str, Column]:
    """Month, day of month, hour, minute and day of week (1 = Sunday) of UTC event time.

    Computed from the epoch number and a UTC date, so the session time zone never
    shifts an event into another hour or day.
    """
    ms = _col(ms)
    d = event_date(ms)
    return {
        "month": F.month(d),
        "dayOfMonth": F.dayofmonth(d),
        "hour": F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int"),
        "minute": F.pmod(F.floor(ms / F.lit(MS_PER_MINUTE)), F.lit(60)).cast("int"),
        "dayofweek": F.dayofweek(d),
    }


def parse_age(s: Column | str) -> Column:
    """Age text to int: the integer part of a trimmed decimal; junk or overflow is NULL."""
    t = F.trim(_col(s))
    return F.when(t.rlike(AGE_PATTERN), F.regexp_extract(t, AGE_PATTERN, 1).try_cast("int"))


def fill_blank(s: Column | str, fill: str = "None") -> Column:
    """NULL or '' becomes `fill`; any other text, white space included, is kept."""
    return F.coalesce(F.nullif(_col(s), F.lit("")), F.lit(fill))


def auction_type_code(s: Column | str) -> Column:
    return code_of(s, AUCTION_TYPES, 3)


def connection_type_code(s: Column | str) -> Column:
    return code_of(s, CONNECTION_TYPES, 3)


def inventory_type_code(s: Column | str) -> Column:
    return code_of(s, INVENTORY_TYPES, 4)


def location_type_code(s: Column | str) -> Column:
    return code_of(s, LOCATION_TYPES, 3)


def gender_flag(s: Column | str) -> Column:
    """True exactly for 'M'; anything else, NULL included, is false."""
    return _col(s).eqNullSafe(F.lit("M"))


def device_os_code(s: Column | str) -> Column:
    """1 for 'Android', else 0 (NULL included)."""
    return F.when(_col(s) == F.lit("Android"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def response_status_code(s: Column | str) -> Column:
    """Won 0 ... InvalidResponse 11; any other status, dirty spellings included, is NULL."""
    return code_of(s, RESPONSE_STATUSES, None)


def first_category(arr: Column | str) -> Column:
    """First element of a list; NULL for a NULL or empty list."""
    return F.get(_col(arr), 0)
