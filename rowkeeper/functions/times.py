"""SQL expressions for timestamp arithmetic, all independent of the session time zone."""

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MILLIS_PER_DAY = 86_400_000


def floor_to_multiple(value: str, step: int | str) -> str:
    """Round an integer down (toward negative infinity) to a multiple of `step`."""
    return f"({value} - pmod({value}, {step}))"


def truncate_to_utc_hour(column: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({floor_to_multiple(f'unix_micros(`{column}`)', MICROS_PER_HOUR)})"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds between two timestamp columns, negative if `end` is earlier."""
    return f"(unix_micros(`{end}`) - unix_micros(`{start}`))"


def format_iso_utc(column: str) -> str:
    """Format a timestamp like 2025-01-06T00:00:01.250000+00:00, omitting the fraction if zero."""
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros(`{column}`), TIMESTAMP_NTZ '1970-01-01')"
    iso_seconds = (
        f"replace(substring_index(CAST({utc_ntz} AS string), '.', 1), ' ', 'T')"
    )
    micros = f"pmod(unix_micros(`{column}`), {MICROS_PER_SECOND})"
    return f"concat({iso_seconds}, if({micros} = 0, '', format_string('.%06d', {micros})), '+00:00')"
