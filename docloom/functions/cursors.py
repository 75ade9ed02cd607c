"""Column expressions to parse and format saved cursors, for tables that store the state of multiple jobs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, regexp_replace, when

from docloom.cursor import DAY_PATTERN, MIDNIGHT_UTC, TIME_KEY, TIME_PATTERN
from docloom.functions.json_values import as_string_or_null, parse_object
from docloom.functions.times import to_utc_timestamp_ntz


def saved_time(state: Column) -> Column:
    """Parse the cursor timestamp from state JSON, or return null if the state is missing or malformed."""
    raw_timestamp = as_string_or_null(parse_object(state)[TIME_KEY])
    timestamp_str = regexp_replace(
        raw_timestamp, rf"\A{DAY_PATTERN}\z", f"$3-$2-$1{MIDNIGHT_UTC}"
    )
    return regexp_extract(timestamp_str, rf"\A{TIME_PATTERN}\z", 0).try_cast(
        "timestamp_ltz"
    )


def cursor_text(timestamp: Column | str) -> Column:
    """Format a timestamp for saved state: UTC, with six fractional digits unless they are all zero."""
    utc_str = to_utc_timestamp_ntz(timestamp).cast("string")
    padded = regexp_replace(concat(utc_str, lit("00000")), r"(\.[0-9]{6})0*", "$1")
    return concat(when(utc_str.contains("."), padded).otherwise(utc_str), lit("+00:00"))
