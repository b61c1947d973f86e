"""Column expressions for receipts and receipt lines.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call Python
per row.
"""

from __future__ import annotations

import calendar
import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Layout of receipt_purchase_date as the app writes it (UTC wall clock).
PURCHASE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# The parser behind PURCHASE_TIME_FORMAT also accepts one or two fraction
# digits, so the exact layout is checked first.
_PURCHASE_TIME_LAYOUT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def purchase_time(text: ColumnOrName = "receipt_purchase_date") -> Column:
    """Parse purchase text strictly as ``yyyy-MM-dd HH:mm:ss.SSS``.

    Any other layout (empty, ``unknown``, no or six fraction digits, ISO
    ``T...Z``, US dates) and any impossible calendar value such as
    ``0000-00-00`` or 30 February gives NULL instead of failing the job.
    The result is a UTC timestamp when the session zone is UTC.
    """
    t = _col(text)
    return F.when(t.rlike(_PURCHASE_TIME_LAYOUT),
                  F.try_to_timestamp(t, F.lit(PURCHASE_TIME_FORMAT)))


def store_key(address: ColumnOrName = "store_address",
              number: ColumnOrName = "store_number",
              phone: ColumnOrName = "store_phone") -> Column:
    """First non-null of store address, store number and store phone.

    Values are taken as printed: case, spaces and leading zeros are kept,
    so the key can split one store or merge two chains that share a
    number. All three are cast to text so a numeric store number never
    forces the address into a number.
    """
    return F.coalesce(_col(address).cast("string"), _col(number).cast("string"),
                      _col(phone).cast("string"))


def has_any(*cols: ColumnOrName) -> Column:
    """True when at least one of the columns is not null."""
    out = None
    for c in cols:
        term = _col(c).isNotNull()
        out = term if out is None else (out | term)
    return out


def leaf_category(category: ColumnOrName = "category") -> Column:
    """Most specific part of a pipe-separated category path.

    The text after the last ``|``; the whole text when there is none; an
    empty string after a trailing pipe; NULL for a NULL path. Nothing is
    trimmed or case-folded.
    """
    return F.substring_index(_col(category), "|", -1)


# The device rule as two deletions, in order: from the first "Fetch" through the
# last "(" after it, then from the first ";" to the end ((?s) lets them span newlines).
DEVICE_PREFIX_PATTERN = r"(?s)Fetch.*\("
DEVICE_SUFFIX_PATTERN = r"(?s);.*"


def device_name(agent: ColumnOrName = "consumer_user_agent") -> Column:
    """Device name as the device report reads it from a user agent.

    Deletes from the first ``Fetch`` through the last ``(`` after it
    (case-sensitive; nothing when there is no such ``(``), then deletes from
    the first ``;`` to the end. ``Fetch/2.1 (iPhone; iOS 14.4)`` gives
    ``iPhone``; ``Fetch/2.1 (moto g(7) power; Android 10)`` gives
    ``7) power``; a browser agent keeps its text up to the first ``;``.
    """
    stripped = F.regexp_replace(_col(agent), DEVICE_PREFIX_PATTERN, "")
    return F.regexp_replace(stripped, DEVICE_SUFFIX_PATTERN, "")


def app_version(agent: ColumnOrName = "consumer_user_agent") -> Column:
    """App version from a ``Fetch/<version> ...`` agent.

    The text after ``Fetch/`` up to the first space; ``other`` for agents
    of other apps or browsers (including lower-case ``fetch/``);
    ``unknown`` for a NULL agent.
    """
    a = _col(agent)
    return (F.when(a.isNull(), F.lit("unknown"))
            .when(a.startswith("Fetch/"), F.regexp_extract(a, r"^Fetch/([^ ]*)", 1))
            .otherwise(F.lit("other")))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def timestamp_literal(value: str | None) -> Column:
    """A UTC wall-clock timestamp literal; NULL means the current time."""
    if value is None:
        return F.current_timestamp()
    return F.lit(value).cast("timestamp")


def lookback_start(as_of: str | None = None, num_months: int = 12) -> Column:
    """Start of the reporting window: ``as_of`` minus whole calendar months.

    The time of day is kept and the day is clamped to the end of a shorter
    month (31 March minus one month is 28 or 29 February). A negative
    number of months moves the start into the future.
    """
    return timestamp_literal(as_of) - F.make_ym_interval(F.lit(0), F.lit(int(num_months)))


def lookback_start_text(as_of: str, num_months: int = 12) -> str:
    """``lookback_start`` computed on the driver, as purchase text.

    Strictly formatted purchase texts have fixed-width digits, so their
    text order is their time order: ``text >= lookback_start_text(...)``
    holds for every row inside the window. Used as an extra, looser filter
    on the raw column it lets Parquet skip row groups by their min/max
    statistics, which the parsed timestamp cannot.
    """
    at = datetime.datetime.fromisoformat(as_of)
    years, month0 = divmod(at.month - 1 - int(num_months), 12)
    year, month = at.year + years, month0 + 1
    day = min(at.day, calendar.monthrange(year, month)[1])
    start = at.replace(year=year, month=month, day=day)
    return start.strftime("%Y-%m-%d %H:%M:%S.") + f"{start.microsecond // 1000:03d}"
