"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from poolscope.functions.columns import as_column

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including the fraction."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the Unix epoch, interpreting ``timestamp`` as UTC."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def from_epoch_millis(millis: str) -> Column:
    """Convert milliseconds since the Unix epoch to a UTC timestamp."""
    return F.expr(f"timestampadd(MILLISECOND, {millis}, {_EPOCH})")


def window_start(timestamp: str, hours: int) -> Column:
    """Truncate ``timestamp`` to a tumbling window of ``hours`` hours, restarting at midnight."""
    return F.expr(
        f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), "
        f"hour({timestamp}) div {hours} * {hours}, 0, 0)"
    )
