"""Column expressions for match metrics and time handling.

Every function returns a ``Column`` built from built-in Spark expressions, so
callers stay inside whole-stage code generation.  Nothing here depends on the
session time zone or on ANSI mode: dates and hours are computed from epoch
arithmetic in UTC, and divisions use ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_THRESHOLD = 1_000_000_000_000  # epochs above 1e12 are milliseconds
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
FIRST_DAY, LAST_DAY = -719_162, 2_932_896  # 0001-01-01 and 9999-12-31


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --------------------------------------------------------------------------
# Time
# --------------------------------------------------------------------------


def epoch_millis(epoch: Column | str) -> Column:
    """Epoch in milliseconds, reading values above 1e12 as ms and the rest as seconds.

    The unit is decided per row, so a batch that mixes both units is handled.
    """
    e = _c(epoch)
    return F.when(e > F.lit(MS_THRESHOLD), e).otherwise(F.try_multiply(e, F.lit(1000)))


def event_time(epoch: Column | str) -> Column:
    """Timestamp (an instant) of an epoch read as ms above 1e12, else as seconds; null outside the years 1 to 9999."""
    ms = epoch_millis(epoch)
    return F.timestamp_millis(F.when(ms.between(FIRST_DAY * MS_PER_DAY, (LAST_DAY + 1) * MS_PER_DAY - 1), ms))


def _calendar_day(day: Column) -> Column:
    """A count of days since 1970-01-01; null outside the years 1 to 9999."""
    return F.when(day.between(FIRST_DAY, LAST_DAY), day).try_cast("int")


def utc_unix_date(epoch: Column | str) -> Column:
    """Days since 1970-01-01 in UTC of an epoch with unit detection; null outside the years 1 to 9999."""
    return _calendar_day(F.floor(epoch_millis(epoch) / F.lit(MS_PER_DAY)))


def utc_date_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch in seconds; null outside the years 1 to 9999."""
    return F.date_from_unix_date(_calendar_day(F.floor(_c(seconds) / F.lit(86_400))))


def utc_date(epoch: Column | str) -> Column:
    """UTC calendar date of an epoch with unit detection."""
    return F.date_from_unix_date(utc_unix_date(epoch))


def utc_hour(epoch: Column | str) -> Column:
    """UTC hour of day (0-23) of an epoch with unit detection."""
    return F.pmod(F.floor(epoch_millis(epoch) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day_of_week(epoch: Column | str) -> Column:
    """UTC day of week, Sunday = 1 to Saturday = 7, of an epoch with unit detection.

    1970-01-01 was a Thursday (day 5).
    """
    return (F.pmod(utc_unix_date(epoch) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def utc_date_of_instant(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp instant, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MS_PER_DAY * 1000)).cast("int"))


def utc_iso_text(ts: Column | str) -> Column:
    """An instant as UTC wall-clock text ``yyyy-MM-dd'T'HH:mm:ss.SSSSSS``."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _c(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


# --------------------------------------------------------------------------
# Performance metrics
# --------------------------------------------------------------------------


def kda(kills: Column | str, deaths: Column | str, assists: Column | str) -> Column:
    """Live KDA: (kills + assists) / deaths, or kills + assists when deaths is 0.

    Rounded to 2 places half away from zero.  Negative deaths still divide.
    """
    k, d, a = _c(kills).cast("long"), _c(deaths), _c(assists).cast("long")
    raw = F.when(d == 0, (k + a).cast("double")).otherwise(F.try_divide(k + a, d))
    return F.round(raw, 2)


def kda_calculated(kills: Column | str, deaths: Column | str, assists: Column | str) -> Column:
    """Cleaned-row KDA: kills + assists when deaths is 0, else the ratio rounded to 2 places."""
    k, d, a = _c(kills).cast("long"), _c(deaths), _c(assists).cast("long")
    return F.when(d == 0, (k + a).cast("double")).otherwise(F.round(F.try_divide(k + a, d), 2))


def kda_landed(kills: Column | str, deaths: Column | str, assists: Column | str) -> Column:
    """Lake KDA: ratio with ties rounded to even when deaths > 0, else kills + assists.

    ``bround`` rounds the shortest decimal form of the double, so an exact tie
    such as 1/8 = 0.125 becomes 0.12, as exact decimal arithmetic gives.
    """
    k, d, a = _c(kills).cast("long"), _c(deaths), _c(assists).cast("long")
    return F.when(d > 0, F.bround(F.try_divide(k + a, d), 2)).otherwise((k + a).cast("double"))


def kda_api(kills: Column | str, deaths: Column | str, assists: Column | str) -> Column:
    """Crawler KDA: (kills + assists) / max(deaths, 1), ties rounded to even."""
    k, d, a = _c(kills).cast("long"), _c(deaths), _c(assists).cast("long")
    return F.bround(F.try_divide(k + a, F.greatest(d, F.lit(1))), 2)


def creep_score(lane: Column | str, neutral: Column | str) -> Column:
    """Lane plus neutral minions; null when either is null (callers pick defaults) or the sum is no int."""
    return (_c(lane).cast("long") + _c(neutral)).try_cast("int")


def per_minute(value: Column | str, duration_s: Column | str) -> Column:
    """``round(value / (duration / 60), 2)``, null for a zero or null duration.

    The operation order matches the published metric: minutes first, then the ratio.
    """
    minutes = F.try_divide(_c(duration_s), F.lit(60.0))
    return F.round(F.try_divide(_c(value).cast("double"), minutes), 2)


def kill_participation(kills: Column | str, assists: Column | str) -> Column:
    """``round((kills + assists) / 10, 2)``.

    The divisor is a constant 10, not the team's kills, so the value can exceed 1.
    """
    return F.round((_c(kills).cast("long") + _c(assists)) / F.lit(10.0), 2)


def position_code(position: Column | str) -> Column:
    """First three characters of a position; ``UNK`` when absent or null, '' stays ''."""
    return F.substring(F.coalesce(_c(position), F.lit("UNKNOWN")), 1, 3)


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``round(100 * n / d, 2)`` half away from zero; null when d is 0 or null."""
    return F.round(F.try_divide(_c(numerator) * F.lit(100.0), _c(denominator)), 2)


def win_flag(win: Column | str) -> Column:
    """1 for a win, 0 for a loss, null for an unknown result."""
    return _c(win).cast("int")


def exact_mean_2dp(value: Column | str) -> Column:
    """Mean of values that carry at most 2 decimals, summed exactly in hundredths.

    Summing doubles in partition order makes the last bits depend on the plan;
    summing integer hundredths and dividing once gives the same double at any
    partitioning, so rounding the mean to 2 places is stable.
    """
    v = _c(value)
    hundredths = F.sum(F.round(v * F.lit(100.0)).cast("decimal(28,0)"))
    return F.try_divide(hundredths.cast("double"), F.count(v) * F.lit(100.0))


def exact_mean_int(value: Column | str) -> Column:
    """Mean of integers as one exact sum divided once; the sum may exceed 64 bits."""
    v = _c(value)
    return F.try_divide(F.sum(v.cast("decimal(20,0)")).cast("double"), F.count(v).cast("double"))


def rounded_mean(value: Column | str, places: int = 2, precision: int = 6) -> Column:
    """Mean rounded half away from zero to ``places``, independent of summation order.

    Each value is fixed to ``precision`` decimals as an integer number of units,
    the units are summed exactly beyond 64 bits, and the mean is rounded with
    whole-number arithmetic; averaging doubles would let the partitioning decide
    which way an exact tie such as 2.305 goes.
    """
    v = _c(value)
    factor = 10**precision
    units = F.sum(F.round(F.round(v, precision) * F.lit(float(factor))).cast("decimal(28,0)"))
    n = F.count(v).cast("long")
    step = F.lit(10 ** (precision - places)).cast("long")
    num = F.abs(units) * 2 + n * step
    den = n * step * 2
    magnitude = ((num - F.pmod(num, den)) / den).cast("long")
    return F.try_divide((F.signum(units) * magnitude).cast("double"), F.lit(float(10**places)))
