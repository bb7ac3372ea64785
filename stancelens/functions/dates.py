"""Parse dates and timestamps from strings such as ``Wed Oct 10 20:19:24 +0000 2018``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

_DATE_PATTERN = r"(?s)^.{4}[A-Za-z]{3} \d\d .{14} (?!0000)\d{4}(?!\d)"
_TIME_PATTERN = r"(?s)^.{10} \d\d:\d\d:\d\d [+-]\d{4} "


def extract_date_text(created_at: Column) -> Column:
    """Strip the time and UTC offset, giving e.g. ``Wed Oct 10 2018``. Input is not validated."""
    return F.concat(F.substring(created_at, 1, 11), F.substring(created_at, 27, 30))


def parse_posting_date(created_at: Column) -> Column:
    """Parse the date as written, ignoring the time and UTC offset; null if the date is invalid."""
    return F.when(
        created_at.rlike(_DATE_PATTERN), _to_iso_date(created_at).try_cast("date")
    )


def parse_posting_timestamp(created_at: Column) -> Column:
    """Parse the timestamp, applying its UTC offset; null if the date, time or offset is invalid."""
    time = F.substring(created_at, 11, 9)
    offset = F.substring(created_at, 21, 5)
    timestamp = F.concat(_to_iso_date(created_at), time, offset).try_cast(
        "timestamp_ltz"
    )
    return F.when(
        created_at.rlike(_DATE_PATTERN) & created_at.rlike(_TIME_PATTERN), timestamp
    )


def _to_iso_date(created_at: Column) -> Column:
    month = F.find_in_set(F.lower(F.substring(created_at, 5, 3)), F.lit(MONTHS))
    year = F.substring(created_at, 27, 4)
    day = F.substring(created_at, 9, 2)
    return F.concat_ws("-", year, month.cast("string"), day)
