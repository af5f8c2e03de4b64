"""Times given as seconds since 1970."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The first and last second of the years 1 to 9999, which timestamps can hold.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def valid_seconds(seconds: Column) -> Column:
    """The seconds if a timestamp can hold them, else NULL."""
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def utc_wall_clock(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock timestamp without zone, whatever the session zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=seconds.cast("decimal(18,6)"))
