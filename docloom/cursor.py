"""The incremental sync cursor and its JSON serialization."""

import json
import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from docloom.functions.times import timestamp_literal

# Keys in the saved state. Only TIME_KEY is required.
TIME_KEY = "last_record_date"
ID_KEY = "last_record_id"

# Supported timestamp formats: "2023-12-01 03:00:00.250700+03:00" (fractional seconds are optional) and
# "01.01.1700" (interpreted as midnight UTC).
TIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{6})?"
    r"[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
)
DAY_PATTERN = r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})"
MIDNIGHT_UTC = " 00:00:00+00:00"


@dataclass(frozen=True)
class Cursor:
    """High-water mark of processed changes: the timestamp ``at``, with an optional film ``id`` as a tiebreaker.

    A single update can give thousands of films the same change timestamp, so a page can end partway through
    them. The id lets the next page resume with the remaining films.
    """

    at: datetime
    id: str | None = None

    @property
    def is_under_way(self) -> bool:
        """Whether the cursor has advanced past its initial position, so most rows are likely already processed."""
        return self.at > INITIAL_CURSOR.at

    def earlier_by(self, lookback: timedelta) -> "Cursor":
        """Return a cursor rewound by ``lookback``, clamped to the initial cursor."""
        return Cursor(self.at - min(lookback, self.at - INITIAL_CURSOR.at))

    def precedes(
        self, timestamp_col: str = "last_update_at", id_col: str = "id"
    ) -> Column:
        """Return a predicate for rows after this cursor. Rows with a null timestamp never match."""
        is_later = col(timestamp_col) > timestamp_literal(self.at)
        if self.id is None:
            return is_later
        return is_later | (
            (col(timestamp_col) == timestamp_literal(self.at)) & (col(id_col) > self.id)
        )

    def may_precede(self, timestamp_col: str = "updated_at") -> Column:
        """Return a predicate for source rows whose timestamp could place a film after this cursor."""
        return (
            col(timestamp_col) > timestamp_literal(self.at)
            if self.id is None
            else col(timestamp_col) >= timestamp_literal(self.at)
        )

    def to_state(self) -> str:
        state = {TIME_KEY: self.at.astimezone(UTC).isoformat(sep=" ")}
        if self.id is not None:
            state[ID_KEY] = self.id
        return json.dumps(state)

    @classmethod
    def from_state(cls, state_json: str | None) -> "Cursor | None":
        """Parse a cursor from saved state, or return None if the state is missing or malformed."""
        try:
            state = json.loads(state_json, parse_constant=_reject_json_constant)
            timestamp_str = re.sub(
                rf"\A{DAY_PATTERN}\Z", rf"\3-\2-\1{MIDNIGHT_UTC}", state[TIME_KEY]
            )
            if not re.fullmatch(TIME_PATTERN, timestamp_str):
                return None
            timestamp = datetime.fromisoformat(timestamp_str).astimezone(UTC)
        except (KeyError, OverflowError, RecursionError, TypeError, ValueError):
            return None
        last_id = state.get(ID_KEY)
        return cls(timestamp, last_id if isinstance(last_id, str) else None)


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Starting position for a job with no valid saved state.
INITIAL_CURSOR = Cursor(datetime(1700, 1, 1, tzinfo=UTC))

# Lower bound for reports that also include timestamps before INITIAL_CURSOR.
MIN_CURSOR = Cursor(datetime.min.replace(tzinfo=UTC), id="")
