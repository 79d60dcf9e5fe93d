"""Date and time expressions on epoch seconds. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlens.constants import DAY, HOUR, MINUTE, TIME_ZONE
from meterlens.functions import ColumnOrName, as_column


def count_intervals(seconds: ColumnOrName, step: int) -> Column:
    """Return the number of whole intervals of length ``step`` in ``seconds``."""
    return F.floor(as_column(seconds) / step)


def floor_to(epoch: ColumnOrName, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    return as_column(epoch) - F.pmod(epoch, step)


def ceil_to(epoch: ColumnOrName, step: int) -> Column:
    """Round epoch seconds up to a multiple of ``step``."""
    return floor_to(as_column(epoch) + (step - 1), step)


def local_epoch_seconds(epoch: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Return local wall-clock time as seconds since 1970-01-01 00:00 local time."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), tz))


def epoch_to_local(epoch: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Convert epoch seconds to local wall-clock time as a ``TIMESTAMP_NTZ``."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", local_epoch_seconds(epoch, tz), origin)


def local_date(epoch: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Return the local calendar date."""
    return F.date_from_unix_date(
        count_intervals(local_epoch_seconds(epoch, tz), DAY).cast("int")
    )


def local_hour(epoch: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Return the local hour of the day (0-23)."""
    return count_intervals(F.pmod(local_epoch_seconds(epoch, tz), DAY), HOUR).cast(
        "int"
    )


def local_minute(epoch: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Return the local minute of the hour (0-59)."""
    return count_intervals(F.pmod(local_epoch_seconds(epoch, tz), HOUR), MINUTE).cast(
        "int"
    )


def month_number(date: ColumnOrName) -> Column:
    """Return a date's month as a YYYYMM integer, the partition key of stored tables."""
    return F.year(date) * 100 + F.month(date)


def local_month(epoch: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Return the local month as a YYYYMM integer."""
    return month_number(local_date(epoch, tz))


def month_label(month: ColumnOrName) -> Column:
    """Format a YYYYMM integer as ``YYYY-MM``."""
    return F.format_string("%04d-%02d", count_intervals(month, 100), F.pmod(month, 100))


def day_start(date: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Return the start of a local date in epoch seconds."""
    midnight = F.timestamp_seconds(F.unix_date(date).cast("long") * DAY)
    return F.unix_seconds(F.to_utc_timestamp(midnight, tz))


def is_weekend(date: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date) >= 5


def slot_label(hour: ColumnOrName, minute: ColumnOrName) -> Column:
    """Format an hour and minute as zero-padded ``HH:MM``."""
    return F.concat(F.lpad(hour, 2, "0"), F.lit(":"), F.lpad(minute, 2, "0"))


def local_time_label(epoch: ColumnOrName, tz: str = TIME_ZONE) -> Column:
    """Format the local time of day as ``HH:MM``, truncating seconds."""
    return slot_label(local_hour(epoch, tz), local_minute(epoch, tz))


def calendar_parts(epoch: ColumnOrName, tz: str = TIME_ZONE) -> dict[str, Column]:
    """Return the local calendar fields as a dict for ``withColumns``. Monday is weekday 0."""
    date = local_date(epoch, tz)
    return {
        "local_date": date,
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.weekday(date),
        "hour": local_hour(epoch, tz),
        "minute": local_minute(epoch, tz),
        "clock": local_time_label(epoch, tz),
    }
