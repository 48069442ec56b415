"""Day windows, local midnights and epoch/text conversions.

Every conversion here is independent of the Spark session time zone: local
text is produced from and parsed to ``TIMESTAMP_NTZ`` values moved between
zones with ``convert_timezone``, and day bounds of a fixed run date are epoch
literals computed with ``zoneinfo``, so filters on the raw epoch columns stay
pushable to the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config
from ..sources.tables import as_date

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Exact local date-time text: yyyy-MM-dd HH:mm:ss with seconds below 60.
_LOCAL_TEXT_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def local_midnight(day, tz: str = config.DEFAULT_TZ) -> int:
    """Epoch second at which local day ``day`` starts in zone ``tz``."""
    d = as_date(day)
    return int(_dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(tz)).timestamp())


def epoch_on_days(column: str | Column, lo, hi, tz: str = config.DEFAULT_TZ) -> Column:
    """``column`` (epoch seconds) falls on a local day in ``lo..hi``; NULL never does.

    Written as a range on the raw long so it reaches the Parquet reader.
    """
    c = F.col(column) if isinstance(column, str) else column
    start = local_midnight(lo, tz)
    end = local_midnight(as_date(hi) + _dt.timedelta(days=1), tz)
    return (c >= F.lit(start)) & (c < F.lit(end))


def epoch_to_local_text(epoch: Column, tz: str = config.DEFAULT_TZ) -> Column:
    """Epoch seconds -> local ``yyyy-MM-dd HH:mm:ss`` text in ``tz``; NULL for NULL."""
    ntz = F.timestamp_add("SECOND", epoch, F.expr(_EPOCH_NTZ))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz)
    return local.cast("string")


def epoch_to_local_day(epoch: Column, tz: str = config.DEFAULT_TZ) -> Column:
    """Local calendar day of an epoch second in ``tz``."""
    ntz = F.timestamp_add("SECOND", epoch, F.expr(_EPOCH_NTZ))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz).cast("date")


def local_text_to_epoch(text: Column, tz: str = config.DEFAULT_TZ) -> Column:
    """Local ``yyyy-MM-dd HH:mm:ss`` text in ``tz`` -> epoch seconds; any other text -> NULL."""
    ok = text.rlike(_LOCAL_TEXT_RE)

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ntz = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), ntz)
    seconds = F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), utc)
    return F.when(ok, seconds)


def local_day_to_midnight_epoch(day: Column, tz: str = config.DEFAULT_TZ) -> Column:
    """Epoch second of local midnight starting ``day`` (a DATE column) in ``tz``."""
    ntz = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0))
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), ntz)
    return F.timestamp_diff("SECOND", F.expr(_EPOCH_NTZ), utc)


@dataclass(frozen=True)
class ReportDates:
    """Window bounds of one run date ``D``: the days and day keys every metric uses."""

    run_date: _dt.date
    tz: str = config.DEFAULT_TZ

    def minus(self, n: int) -> _dt.date:
        return self.run_date - _dt.timedelta(days=n)

    @property
    def d1(self) -> _dt.date:
        return self.minus(1)

    @property
    def d4(self) -> _dt.date:
        return self.minus(4)

    @property
    def d10(self) -> _dt.date:
        return self.minus(10)

    @property
    def d90(self) -> _dt.date:
        return self.minus(90)

    @property
    def d100(self) -> _dt.date:
        return self.minus(100)

    @property
    def id_d1(self) -> int:
        return local_midnight(self.d1, self.tz)

    @property
    def id_d4(self) -> int:
        return local_midnight(self.d4, self.tz)

    @property
    def end_d1(self) -> int:
        return local_midnight(self.run_date, self.tz)


def report_dates(run_date, tz: str = config.DEFAULT_TZ) -> ReportDates:
    return ReportDates(as_date(run_date), tz)


def day_range(first, last) -> list[_dt.date]:
    lo, hi = as_date(first), as_date(last)
    return [lo + _dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
