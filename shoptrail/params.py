"""Report request parameters: date range, audience filters and page flow."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True, order=True)
class DateRange:
    """A range of log dates, exclusive of both ``start`` and ``end``."""

    start: date
    end: date


@dataclass(frozen=True)
class Audience:
    """Session-level filters. A session must match all that are set; unset filters are ignored.

    Age, profession, home city and sex apply to the session's user. The age bounds are inclusive and
    apply only when both are given. ``keywords`` and ``category_ids`` match sessions that searched
    for or clicked any of the listed values, respectively. Strings must match exactly.
    """

    start_age: int | None = None
    end_age: int | None = None
    professionals: tuple[str, ...] = ()
    cities: tuple[str, ...] = ()
    sex: str | None = None
    keywords: tuple[str, ...] = ()
    category_ids: tuple[int, ...] = ()


@dataclass(frozen=True)
class Task:
    """The parameters of a single report request."""

    dates: DateRange
    audience: Audience = Audience()
    page_flow: tuple[int, ...] = ()
