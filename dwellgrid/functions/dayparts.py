"""The five day parts used to aggregate presence."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellgrid.functions.clock import HOUR, from_seconds, format_timestamp
from dwellgrid.functions.columns import ColumnOrName


class DayPart(NamedTuple):
    """A named, inclusive range of local hours."""

    name: str
    first_hour: int
    last_hour: int

    @property
    def n_hours(self) -> int:
        return self.last_hour - self.first_hour + 1

    @property
    def label(self) -> str:
        return f"Time: {self.first_hour:02d}.00 - {self.last_hour + 1:02d}.00"

    @property
    def column(self) -> str:
        """The column name for this day part."""
        return self.name.lower()


# Day parts with their first and last local hour.
DAY_PARTS = (
    DayPart("Home_1", 0, 5),
    DayPart("Commute_1", 6, 7),
    DayPart("Working", 8, 17),
    DayPart("Commute_2", 18, 20),
    DayPart("Home_2", 21, 23),
)

# Number of hours that local time is ahead of UTC.
UTC_OFFSET_HOURS = 7


def hour_class(ts: ColumnOrName) -> Column:
    """Return the name of the day part containing a local timestamp."""
    names_by_hour = [part.name for part in DAY_PARTS for _ in range(part.n_hours)]
    return F.get(F.lit(names_by_hour), F.hour(ts))


def day_part_label(name: ColumnOrName) -> Column:
    """Return a day part's display label, such as 'Time: 08.00 - 18.00'."""
    return _lookup_day_part(name, lambda part: part.label)


def day_part_start_utc(
    date: ColumnOrName, name: ColumnOrName, offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Return the start of a day part's first hour on a local date, as a UTC string."""
    return _format_utc(
        date, _lookup_day_part(name, lambda part: part.first_hour), offset_hours
    )


def day_part_end_utc(
    date: ColumnOrName, name: ColumnOrName, offset_hours: float = UTC_OFFSET_HOURS
) -> Column:
    """Return the start (not the end) of a day part's last hour on a local date, as a UTC string."""
    return _format_utc(
        date, _lookup_day_part(name, lambda part: part.last_hour), offset_hours
    )


def _lookup_day_part(
    name: ColumnOrName, get_value: Callable[[DayPart], object]
) -> Column:
    entries = [
        F.lit(item) for part in DAY_PARTS for item in (part.name, get_value(part))
    ]
    return F.try_element_at(F.create_map(entries), name)


def _format_utc(date: ColumnOrName, hour: Column, offset_hours: float) -> Column:
    local_seconds = (F.unix_date(date).cast("bigint") * 24 + hour) * HOUR
    return format_timestamp(from_seconds(local_seconds - round(offset_hours * HOUR)))
