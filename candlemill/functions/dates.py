"""Column expressions for dates, load timestamps and download lookback periods."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PERIOD = "20y"

# A period is 1 to 999 days, months or years, the year to date, or the full history.
PERIOD_PATTERN = "([1-9][0-9]{0,2})(d|mo|y)|ytd|max"
_WHOLE_PERIOD = rf"\A(?:{PERIOD_PATTERN})\z"

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_period(period: Column) -> Column:
    """Return whether the string is a valid period, such as ``5d``, ``3mo``, ``20y``, ``ytd`` or ``max``."""
    return period.rlike(_WHOLE_PERIOD)


def day_before_period(period: Column, end_date: Column) -> Column:
    """Return the day before the start of the period ending on ``end_date``; null for ``max`` or malformed periods."""
    count = F.regexp_extract(period, _WHOLE_PERIOD, 1).try_cast("int")
    unit = F.regexp_extract(period, _WHOLE_PERIOD, 2)
    return (
        F.when(unit == "d", F.date_sub(end_date, count))
        .when(unit == "mo", F.add_months(end_date, -count))
        .when(unit == "y", F.add_months(end_date, -12 * count))
        .when(period == "ytd", F.date_sub(F.trunc(end_date, "year"), 1))
    )


def iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(timestamp_col).cast("date")


def hour_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour, avoiding the session time zone conversion in ``date_trunc``."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp_col), day_of(timestamp_col).cast("timestamp_ntz")
    )


def load_time() -> Column:
    """Return the current UTC time as a literal, so it stays the same when a write is retried."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
