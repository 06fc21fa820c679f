"""Date ranges and default dates for the built-in queries."""

from datetime import date, timedelta
from typing import NamedTuple

MAILING_HISTORY_START = date(2023, 6, 1)
VISIT_HISTORY_START = date(2024, 1, 1)

# Snapshot date of the stored history, and date of the latest raw exports.
HISTORY_AS_OF = date(2024, 10, 5)
EXPORTS_AS_OF = date(2024, 11, 16)


class Period(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def before(cls, as_of: date, since: date) -> "Period":
        """Return the period from `since` up to but excluding `as_of`, which is still an incomplete day."""
        return cls(since, as_of - timedelta(days=1))

    @classmethod
    def pending(
        cls,
        last_loaded: date | None,
        as_of: date,
        initial_date: date = VISIT_HISTORY_START,
    ) -> "Period":
        """Return the complete days after `last_loaded`, or from `initial_date` if nothing has been loaded."""
        return cls.before(
            as_of, last_loaded + timedelta(days=1) if last_loaded else initial_date
        )

    @property
    def is_empty(self) -> bool:
        return self.last < self.first

    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]


VISIT_HISTORY = Period.before(HISTORY_AS_OF, since=VISIT_HISTORY_START)
