"""SQL expressions for wall-clock arithmetic on ``timestamp_ntz``.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps
around daylight-saving transitions. These expressions are independent of the time zone.
"""

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def floor_hours(timestamp: str, hours: int = 1) -> str:
    """Truncate ``timestamp`` to the start of its ``hours``-hour window, with windows aligned to midnight."""
    midnight = f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ)"
    return (
        f"({midnight} + make_dt_interval(0, hour({timestamp}) div {hours} * {hours}))"
    )


def micros_between(start: str, end: str) -> str:
    """Return the time from ``start`` to ``end`` in microseconds, the unit of ``SECOND``, ``MINUTE`` and ``HOUR``."""
    return f"(({end} - {start}) div INTERVAL '0.000001' SECOND)"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the epoch."""
    return micros_between(EPOCH, timestamp)


def from_micros(micros: str) -> str:
    """Convert microseconds since the epoch to a timestamp. Inverse of ``to_micros``."""
    return f"({EPOCH} + {micros} * INTERVAL '0.000001' SECOND)"


CALL_HOUR = floor_hours("datetime_stamp")
CALL_DATE = "CAST(datetime_stamp AS DATE)"
