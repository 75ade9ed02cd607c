"""Cursor persistence for sync jobs."""

from pyspark.sql import SparkSession

from docloom.cursor import Cursor
from docloom.files import Journal


class CursorStore:
    """Stores the cursor in a directory with one small JSON file per save. The latest file is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    def load(self) -> Cursor | None:
        """Return the saved cursor, or None if it is missing or corrupt."""
        return Cursor.from_state(self._journal.newest_text())

    def save(self, cursor: Cursor) -> None:
        self._journal.append_text(cursor.to_state())

    def adopt(self, state: str | None) -> None:
        """Initialize the store from an external state file's contents, unless it has already been written to."""
        if state is not None and self._journal.newest_text() is None:
            self._journal.append_text(state)
