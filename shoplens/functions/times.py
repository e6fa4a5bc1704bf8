"""Time helpers: UTC wall-clock text to instants, and day / minute labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_wall_time(col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text holding UTC wall time to a timestamp, independent of the session time
    zone; text that does not parse gives null."""
    return F.try_to_timestamp(F.concat(_col(col), F.lit(" +0000")), F.lit(fmt + " Z"))


def _in_zone(ts: Column, tz: str) -> Column:
    # Wall-clock time of the instant in tz, as a zone-less timestamp. It is counted from the
    # epoch, as the session's own wall time is ambiguous when its clocks go back.
    micros, day = F.unix_micros(ts), 86_400_000_000
    rest = F.pmod(micros, F.lit(day))
    days = F.call_function("div", micros - rest, F.lit(day)).cast("int")
    since = F.make_dt_interval(days, secs=(rest / 1_000_000).cast("decimal(18,6)"))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since
    return utc if tz == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def event_day(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of the instant ``ts`` in ``tz``."""
    return F.to_date(_in_zone(_col(ts), tz))


def event_minute(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour and minute of the instant ``ts`` in ``tz`` as zero-padded 24-hour ``HH:mm``."""
    return F.date_format(_in_zone(_col(ts), tz), "HH:mm")


def minute_start(ts: Column | str) -> Column:
    """The instant truncated to its whole minute."""
    return F.date_trunc("minute", _col(ts))
