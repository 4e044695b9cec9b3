"""Time and date expressions: ping-time parsing, file days, calendar fields and text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-day hour:minute:second with '-', ' ' and ':' separators;
# every field but the year may drop its leading zero.
PING_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"

# The first yyyyMMdd group of a shard file name is the day the file is named for.
FILE_DAY_PATTERN = r"(\d{8})"

# The shard number follows 'part' in a shard file name.
SHARD_PATTERN = r"part(\d+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ping_time(text: Column | str, trim: bool = False) -> Column:
    """Parse ping time text as a TIMESTAMP_NTZ, null when it is not a valid calendar time.

    Accepts padded and unpadded fields (``2019-04-03 09:05:07`` and
    ``2019-4-3 9:5:7``).  Junk such as ``''``, ``'NULL'`` or
    ``'0000-00-00 00:00:00'`` and impossible dates give null rather than an
    error, so one bad line never aborts a scan.  The result does not depend on
    the session time zone.
    """
    s = _col(text)
    if trim:
        s = F.trim(s)
    # The text is read as a wall-clock time at UTC (an explicit +0000 offset,
    # so the session time zone plays no part) and moved onto the NTZ epoch.
    # The parser rejects impossible dates, hour 24 and second 60 by itself.
    at_utc = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("y-M-d H:m:s Z"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(s.rlike(PING_TIME_PATTERN), F.timestamp_add("SECOND", F.unix_seconds(at_utc), epoch))


def file_day_of(source_file: Column | str) -> Column:
    """Day a shard file is named for: the first yyyyMMdd date in its name."""
    digits = F.regexp_extract(_col(source_file), FILE_DAY_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def shard_of(source_file: Column | str) -> Column:
    """Shard number of a shard file: the digits after 'part'."""
    digits = F.regexp_extract(_col(source_file), SHARD_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("int"))


def weekday(day: Column | str) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(day))


def hour_scaled(hour: Column | str) -> Column:
    """Service hour scaled by fixed constants: (hour - 8) / 14, so 9 -> 1/14 and 22 -> 1."""
    return (_col(hour).cast("double") - F.lit(8.0)) / F.lit(14.0)


def weekday_scaled(wd: Column | str) -> Column:
    """Weekday scaled by fixed constants: (weekday + 1) / 7, so Monday -> 1/7 and Sunday -> 1."""
    return (_col(wd).cast("double") + F.lit(1.0)) / F.lit(7.0)


def ymd_key(day: Column | str) -> Column:
    """yyyyMMdd text, as used in shard file names and forecast output."""
    return F.date_format(_col(day), "yyyyMMdd")


def iso_key(day: Column | str) -> Column:
    """yyyy-MM-dd text, as used in the weather file."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def ym_key(day: Column | str) -> Column:
    """yyyyMM text, as used to name monthly weather pages."""
    return F.date_format(_col(day), "yyyyMM")


def day_sequence(first: Column, last: Column) -> Column:
    """Array of every day from first to last inclusive."""
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))


def hour_sequence(first_hour: int, last_hour: int) -> Column:
    """Array of the hours first_hour..last_hour inclusive."""
    return F.sequence(F.lit(first_hour), F.lit(last_hour))
