"""Search times: validation, parsing and calendar placement.

The log stores the search time as integer text, epoch milliseconds for current
clients and epoch seconds for some old ones.  Only an optional sign followed by
ASCII digits that fits a signed 64-bit integer is a valid time; everything else
(blanks, decimals, exponents, dates) is rejected rather than guessed at.
Calendar days and hours are those of UTC+8, the log's business time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits only; \z so that a trailing newline is not accepted.
VALID_TIMESTAMP_PATTERN = r"^[+-]?[0-9]+\z"
# Values of 10^11 and more (more than 11 digits) are epoch milliseconds, smaller ones seconds.
MILLIS_THRESHOLD = 100_000_000_000
# Offset of the business time zone, UTC+8, in milliseconds.
ZONE_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
# Days since 1970-01-01 of the first day of year 1 and the last of year 9999.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
HOUR_MS = 3_600_000


def parse_timestamp(text: Column) -> Column:
    """The time as a bigint, or null when the text is not a valid integer."""
    return F.when(text.rlike(VALID_TIMESTAMP_PATTERN), text.try_cast("bigint"))


def is_valid_timestamp(text: Column) -> Column:
    """True for valid time text; false (never null) otherwise."""
    return F.coalesce(parse_timestamp(text).isNotNull(), F.lit(False))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch, reading large values as ms and small ones as s."""
    is_ms = (ts >= MILLIS_THRESHOLD) | (ts <= -MILLIS_THRESHOLD)
    return F.when(is_ms, ts).otherwise(ts * 1000)


def local_millis(ts: Column) -> Column:
    """Milliseconds of UTC+8 wall-clock time; null if out of the 64-bit range."""
    return F.try_add(epoch_millis(ts), F.lit(ZONE_OFFSET_MS))


def local_epoch_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the search time's UTC+8 calendar day."""
    return F.floor(local_millis(ts) / F.lit(DAY_MS))


def local_day_key(ts: Column) -> Column:
    """The UTC+8 calendar day of the search time as yyyyMMdd; null outside the years 1 to 9999."""
    day = local_epoch_day(ts)
    within = F.when(day.between(FIRST_DAY, LAST_DAY), day).cast("int")
    return F.date_format(F.date_from_unix_date(within), "yyyyMMdd")


def local_hour(ts: Column) -> Column:
    """Hour 0 to 23 of the search time in UTC+8."""
    return F.floor(F.pmod(local_millis(ts), F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def local_hour_start(ts: Column) -> Column:
    """Start of the search time's UTC+8 hour as 'yyyy-MM-dd HH:00'."""
    day = F.date_from_unix_date(local_epoch_day(ts).try_cast("int"))
    return F.format_string("%s %02d:00", F.date_format(day, "yyyy-MM-dd"), local_hour(ts))


def datekey_epoch_day(datekey: Column) -> Column:
    """Days since 1970-01-01 of a yyyyMMdd day key."""
    return F.unix_date(F.to_date(datekey, "yyyyMMdd"))
