from datetime import UTC, datetime

from hypothesis import given
from hypothesis import strategies as st

from docloom.cursor import INITIAL_CURSOR, Cursor
from docloom.functions.cursors import saved_time
from tests.awkward import STATES
from tests.support import apply_column_function


@given(st.datetimes(timezones=st.just(UTC)), st.none() | st.text())
def test_cursor_state_round_trip(timestamp, last_id):
    assert Cursor.from_state(Cursor(timestamp, last_id).to_state()) == Cursor(
        timestamp, last_id
    )


def test_parses_both_state_formats():
    assert Cursor.from_state(STATES["start"]) == INITIAL_CURSOR
    assert Cursor.from_state(STATES["movies"]) == Cursor(
        datetime(2023, 12, 1, tzinfo=UTC)
    )


def test_python_and_spark_state_parsers_agree(spark):
    cursors = {state: Cursor.from_state(state) for state in STATES.values()}
    assert apply_column_function(spark, saved_time, cursors) == {
        state: cursor and cursor.at for state, cursor in cursors.items()
    }
