"""Calendar and clock expressions over zone-less timestamps.

All values come from the wall-clock fields of ``timestamp_ntz`` columns, so
the session time zone (daylight-saving gaps included) never changes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (ISO weekday 1 to 7).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# English month names, January first (month 1 to 12).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_of(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def iso_weekday(d) -> Column:
    """ISO weekday number: Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def weekday_name(number: Column) -> Column:
    """English name of an ISO weekday number (1 is Monday); null when out of range."""
    return F.try_element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), number)


def month_name(month: Column) -> Column:
    """English name of a month number 1 to 12; null when out of range."""
    return F.try_element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month)


def calendar_columns(d, weekday_mode: str = "iso") -> list[Column]:
    """The calendar attributes of the date dimension, in its column order.

    ``weekday_mode='iso'`` numbers Monday 1 to Sunday 7 with true names.
    ``weekday_mode='as_written'`` keeps the numbering of earlier outputs of
    this warehouse: Sunday 1 to Saturday 7, each named after the following
    day.
    """
    d = _col(d)
    if weekday_mode == "iso":
        dow = iso_weekday(d)
    elif weekday_mode == "as_written":
        dow = F.dayofweek(d).cast("int")
    else:
        raise ValueError(f"unknown weekday mode {weekday_mode!r}")
    return [
        F.dayofmonth(d).cast("int").alias("day"),
        dow.alias("day_of_week"),
        weekday_name(dow).alias("day_of_week_string"),
        F.weekofyear(d).cast("int").alias("week"),
        F.month(d).cast("int").alias("month"),
        month_name(F.month(d)).alias("month_string"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
    ]


def time_of_day_micros(ts) -> Column:
    """Microseconds since midnight of the wall-clock time, fraction kept."""
    ts = _col(ts)
    whole = (F.hour(ts).cast("long") * 3600 + F.minute(ts).cast("long") * 60) * MICROS_PER_SECOND
    seconds = (F.date_part(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")
    return whole + seconds


def clock_columns(micros) -> list[Column]:
    """Text, hour, minute, second and AM/PM of a time of day in microseconds.

    The text is ``HH:MM:SS`` with ``.ffffff`` only when the fraction is not
    zero.  A null time gets ampm ``PM``, as in the source's searched CASE.
    """
    m = _col(micros)
    hour = (F.floor(m / MICROS_PER_HOUR)).cast("int")
    minute = (F.floor(F.pmod(m, F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE)).cast("int")
    second = (F.floor(F.pmod(m, F.lit(MICROS_PER_MINUTE)) / MICROS_PER_SECOND)).cast("int")
    fraction = F.pmod(m, F.lit(MICROS_PER_SECOND))
    text = F.when(m.isNotNull(), F.concat(
        F.format_string("%02d:%02d:%02d", hour, minute, second),
        F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))
         .otherwise(F.lit(""))))
    return [
        text.alias("time"),
        hour.alias("hour"),
        minute.alias("minute"),
        second.alias("second"),
        half_day(hour).alias("ampm"),
    ]


def half_day(hour: Column) -> Column:
    """'AM' when the hour is below 12, else 'PM' (also for null)."""
    return F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))


def month_start(ts) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp (wall clock)."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * (24 * MICROS_PER_HOUR) + time_of_day_micros(ts)
