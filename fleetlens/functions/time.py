"""Event-time helpers. Durations are whole microseconds; nothing depends on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.schemas import DAY_SECONDS, ORIGIN_EPOCH_S

MICROS = 1_000_000


def epoch_micros(epoch_seconds: Column) -> Column:
    """Epoch seconds held in a double, rounded to the nearest whole microsecond (long).

    Times more than about 100,000 years away, such as microseconds sent as seconds, give null.
    """
    micros = F.round(epoch_seconds * F.lit(float(MICROS)))
    return F.when(F.abs(micros) < F.lit(4e18), micros.try_cast("long"))


def micros_to_timestamp(micros: Column) -> Column:
    return F.timestamp_micros(micros)


def event_time(epoch_seconds: Column) -> Column:
    """UTC timestamp of an epoch-seconds double, rounded to the microsecond."""
    return F.timestamp_micros(epoch_micros(epoch_seconds))


def floor_div(a: Column, b: int) -> Column:
    """Floor division of a long by a positive constant (rounds toward minus infinity)."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def day_index(epoch_seconds: Column, origin_s: int = ORIGIN_EPOCH_S,
              day_seconds: int = DAY_SECONDS) -> Column:
    """Whole days since ``origin_s``: floor((t - origin) / day), computed on microseconds."""
    us = epoch_micros(epoch_seconds) - F.lit(origin_s * MICROS)
    period = day_seconds * MICROS
    return ((us - F.pmod(us, F.lit(period))) / F.lit(period)).cast("long")


def micros_day_index(us: Column, origin_s: int = ORIGIN_EPOCH_S,
                     day_seconds: int = DAY_SECONDS) -> Column:
    """day_index for a column that already holds epoch microseconds."""
    rel = us - F.lit(origin_s * MICROS)
    period = day_seconds * MICROS
    return ((rel - F.pmod(rel, F.lit(period))) / F.lit(period)).cast("long")


def truncate_micros(us: Column, width_s: int) -> Column:
    """Start of the ``width_s``-second bucket holding ``us`` (aligned to the epoch)."""
    width = width_s * MICROS
    return us - F.pmod(us, F.lit(width))


def timestamp_micros_of(ts: Column) -> Column:
    return F.unix_micros(ts)


def tenths_half_up(micros: Column) -> Column:
    """A non-negative microsecond duration in seconds, rounded half up to 0.1 s (double)."""
    return ((micros + F.lit(50_000)) - F.pmod(micros + F.lit(50_000), F.lit(100_000))) / F.lit(MICROS)


def tenths_text(micros: Column) -> Column:
    """The same rounding written with exactly one decimal, as in ``612.0``."""
    tenths = ((micros + F.lit(50_000)) - F.pmod(micros + F.lit(50_000), F.lit(100_000))) / F.lit(100_000)
    tenths = tenths.cast("long")
    return F.concat((tenths / 10).cast("long").cast("string"), F.lit("."),
                    F.pmod(tenths, F.lit(10)).cast("string"))


def seconds_between(later_us: Column, earlier_us: Column) -> Column:
    return (later_us - earlier_us) / F.lit(float(MICROS))
