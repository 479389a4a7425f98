"""Date and time arithmetic on local Japanese (JST) timestamps.

Market times are ``timestamp_ntz``. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert
such values through the session time zone and return wrong results if it observes daylight saving time,
so these functions use only casts and intervals.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_sub,
    expr,
    hour,
    lit,
    make_dt_interval,
    pmod,
    trunc,
    unix_date,
    year,
)

from wattmill.schema import TS_COLUMN, Fact

JST = timezone(timedelta(hours=9))
EPOCH = date(1970, 1, 1)
MINUTES_PER_DAY = 1_440
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = MINUTES_PER_DAY * MICROS_PER_MINUTE

type Moment = datetime | date | str


def to_naive_jst(value: Moment) -> datetime:
    """Parse a date, datetime or ISO string as a naive JST datetime. Timezone-aware values are converted to JST."""
    parsed = datetime.fromisoformat(str(value))
    return parsed.astimezone(JST).replace(tzinfo=None) if parsed.tzinfo else parsed


def market_time_lit(value: Moment) -> Column:
    """Create a ``timestamp_ntz`` literal in market time (JST)."""
    return lit(to_naive_jst(value).isoformat()).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Create an interval literal of ``count`` minutes."""
    return expr(f"INTERVAL {count:d} MINUTES")


def epoch_day(time: Column) -> Column:
    """Return the number of days from 1970-01-01 to the date of a local timestamp."""
    return unix_date(time.cast("date"))


def epoch_micros(time: Column) -> Column:
    """Return the exact number of microseconds from 1970-01-01 00:00 to a local timestamp."""
    since_midnight = time - time.cast("date").cast("timestamp_ntz")
    return epoch_day(time).cast("long") * MICROS_PER_DAY + (
        since_midnight * 1_000_000
    ).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the difference between two local timestamps in fractional minutes."""
    return (epoch_micros(end) - epoch_micros(start)) / MICROS_PER_MINUTE


def from_epoch_minutes(epoch_minutes: Column) -> Column:
    """Convert minutes since 1970-01-01 00:00 to a local timestamp."""
    return market_time_lit(EPOCH) + minutes(1) * epoch_minutes


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def floor_time(time: Column, step_minutes: int) -> Column:
    """Round a local timestamp down to a multiple of ``step_minutes``, which must divide 60."""
    minute = F.minute(time)
    time_of_day = make_dt_interval(
        hours=hour(time), mins=minute - minute % step_minutes
    )
    return time.cast("date").cast("timestamp_ntz") + time_of_day


def chunk_start(time: Column, chunk_days: int) -> Column:
    """Return the start date of the chunk containing the timestamp. Chunks are aligned to 1970-01-01."""
    return date_sub(time.cast("date"), pmod(epoch_day(time), lit(chunk_days)))


def fiscal_year(day: Column) -> Column:
    """Return the date's April-to-March fiscal year, labelled by its starting year."""
    return year(add_months(day, -3))


def interval_start(fact: Fact) -> Column:
    """Return the start of a fact row's interval, whether the publisher timestamps its start or its end."""
    return (
        col(TS_COLUMN) - minutes(fact.step_minutes)
        if fact.names_step_end
        else col(TS_COLUMN)
    )


def business_date(fact: Fact) -> Column:
    """Return a fact row's business date. An interval ending at midnight belongs to the previous day."""
    return interval_start(fact).cast("date").alias("day")


def business_month(fact: Fact) -> Column:
    """Return the first day of a fact row's business month."""
    return trunc(interval_start(fact).cast("date"), "month").alias("month")
