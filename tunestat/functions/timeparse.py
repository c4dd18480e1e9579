"""Strict parsing of ISO wall-clock timestamps written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape after trimming white space: date, 'T' or one space, time,
# optional 1-9 fraction digits, optional zone suffix (Z or +HH:MM / -HH:MM).
ISO_WALLCLOCK_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(?:Z|[+-]\d{2}:\d{2})?$"
)


def parse_iso_wallclock(text: Column) -> Column:
    """Parse text into TIMESTAMP_NTZ, or null when it is not a valid ISO date and time.

    The zone suffix is dropped, not applied, so the result is the wall-clock time
    the text states. Fractions are kept to the microsecond and further digits cut.
    Impossible dates and times (2024-02-30, hour 24) give null.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    ok = trimmed.rlike(ISO_WALLCLOCK_PATTERN)
    day = F.regexp_extract(trimmed, ISO_WALLCLOCK_PATTERN, 1)
    clock = F.regexp_extract(trimmed, ISO_WALLCLOCK_PATTERN, 2)
    fraction = F.rpad(F.substring(F.regexp_extract(trimmed, ISO_WALLCLOCK_PATTERN, 3), 1, 6), 6, "0")
    canonical = F.concat_ws("", day, F.lit(" "), clock, F.lit("."), fraction)
    return F.when(ok, canonical.try_cast("timestamp_ntz"))
