"""Build and validate NDJSON bulk requests, where each entry is an action line followed by a document line.

Input lines have the columns ``request_id``, ``line_no`` and ``body``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    count_distinct,
    count_if,
    create_map,
    exists,
    explode,
    flatten,
    lit,
    map_values,
    min_by,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from docloom.functions import json_values as json
from docloom.functions.ratings import to_index_rating
from docloom.model import (
    DOCUMENT_FIELDS,
    DOCUMENT_TYPES,
    NAMES_TYPE,
    NESTED_FIELDS,
    PERSON_FIELDS,
)
from docloom.operators.joins import lookup_join
from docloom.operators.ordered import OrderedRows, count_before, next_row, previous_row
from docloom.operators.sizing import with_reliable_size, repartition_small_input
from docloom.scratch import materialize

ACTION_PREFIX = '{"index"'
POSITION_COLUMNS = ("request_id", "line_no")

# Verdicts for non-document lines and for valid documents. Any other verdict is a rejection.
NON_DOCUMENT_VERDICTS = ("blank", "action")
ACCEPTED = "accepted"

_STRING_FIELDS = [
    field for field, data_type in DOCUMENT_TYPES.items() if data_type == "string"
]
_NAME_LIST_FIELDS = [
    field for field, data_type in DOCUMENT_TYPES.items() if data_type == NAMES_TYPE
]


def action_line(index: str, action: str = "index") -> Column:
    """Build the bulk action line for the document ``id``. Resending a document overwrites the existing version."""
    return to_json(
        struct(struct(lit(index).alias("_index"), col("id").alias("_id")).alias(action))
    )


def build_bulk_entry(index: str, fields: tuple[str, ...] = DOCUMENT_FIELDS) -> Column:
    """Concatenate the action and document lines into one value so that they stay adjacent."""
    return concat_ws("\n", action_line(index), json.to_json_with_nulls(struct(*fields)))


def _is_blank() -> Column:
    return col("body").isNull() | (btrim("body", lit(" \t\n\r\f\v")) == "")


def _is_action() -> Column:
    return col("body").startswith(ACTION_PREFIX)


def _evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` only once. With a plain column, predicate pushdown would duplicate the expression."""
    return explode(array(value))


def _parse_person(value: Column) -> Column:
    return struct(
        json.as_object(value).alias("members"), json.is_absent(value).alias("is_absent")
    )


def _is_invalid_person(person: Column) -> Column:
    members = person["members"]
    has_nested_value = exists(map_values(members), json.is_container)
    return when(members.isNull(), ~person["is_absent"]).otherwise(has_nested_value)


def _to_person_struct(person: Column) -> Column:
    members = person["members"]
    return when(
        members.isNotNull(),
        struct(*(json.as_text(members[f]).alias(f) for f in PERSON_FIELDS)),
    )


def _find_unknown_fields(members: Column) -> Column:
    """Map each parent field (an empty string for the top level) to its distinct unknown keys."""
    entries = [lit(""), json.get_unknown_keys(members, DOCUMENT_FIELDS)]
    for path in NESTED_FIELDS:
        keys_per_person = transform(
            f"_{path}",
            lambda person: json.get_unknown_keys(person["members"], PERSON_FIELDS),
        )
        entries += [lit(path), array_distinct(flatten(array_compact(keys_per_person)))]
    return create_map(*entries)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line against the strict schema, adding ``verdict``, ``unknown_fields`` and ``document``.

    The verdict is the first match among blank, action, malformed, unknown_field, bad_rating, bad_type
    and accepted. ``document`` is only meaningful for accepted lines: missing fields are null, single values
    in list fields are wrapped in a list, and numbers and booleans in text fields are coerced to strings.
    """
    non_document_verdict = when(_is_blank(), "blank").when(_is_action(), "action")
    document_text = when(non_document_verdict.isNull(), col("body"))
    members = col("_members")
    parsed = (
        lines.withColumn(
            "_text", _evaluate_once(json.quote_long_integers(document_text))
        )
        .withColumn("_members", _evaluate_once(json.parse_object(col("_text"))))
        .withColumns(
            {"_rating": json.as_text(members["imdb_rating"])}
            | {f"_{field}": json.as_list(members[field]) for field in _NAME_LIST_FIELDS}
            | {
                f"_{path}": transform(json.as_list(members[path]), _parse_person)
                for path in NESTED_FIELDS
            }
        )
        .withColumn("unknown_fields", _find_unknown_fields(members))
    )

    def flatten_fields(fields) -> Column:
        return flatten(array_compact(array(*(f"_{field}" for field in fields))))

    rating = when(
        col("_rating").rlike(json.NUMBER_PATTERN), to_index_rating(col("_rating"))
    )
    scalars = concat(
        array(*(members[field] for field in _STRING_FIELDS)),
        flatten_fields(_NAME_LIST_FIELDS),
    )
    verdict = (
        non_document_verdict.when(members.isNull(), "malformed")
        .when(
            exists(map_values("unknown_fields"), lambda keys: size(keys) > 0),
            "unknown_field",
        )
        .when(col("_rating").isNotNull() & rating.isNull(), "bad_rating")
        .when(
            exists(scalars, json.is_container)
            | exists(flatten_fields(NESTED_FIELDS), _is_invalid_person),
            "bad_type",
        )
        .otherwise(ACCEPTED)
    )
    values = (
        {"imdb_rating": rating}
        | {field: json.as_text(members[field]) for field in _STRING_FIELDS}
        | {field: col(f"_{field}").try_cast(NAMES_TYPE) for field in _NAME_LIST_FIELDS}
        | {path: transform(f"_{path}", _to_person_struct) for path in NESTED_FIELDS}
    )
    document = struct(*(values[field].alias(field) for field in DOCUMENT_FIELDS))
    validated = parsed.withColumn("verdict", _evaluate_once(verdict))
    return validated.select(
        *lines.columns, "verdict", "unknown_fields", document.alias("document")
    )


def validate_documents(lines: DataFrame) -> DataFrame:
    """Like ``validate_lines``, but exclude blank lines and action lines."""
    return validate_lines(
        repartition_small_input(lines.filter(~_is_blank() & ~_is_action()))
    )


def count_unknown_fields(lines: DataFrame) -> DataFrame:
    """Return ``(parent, field, n_lines, n_requests, first_request_id)`` for each field not in the schema."""
    return (
        validate_documents(lines)
        .select("request_id", explode("unknown_fields").alias("parent", "keys"))
        .select("request_id", "parent", explode("keys").alias("field"))
        .groupBy("parent", "field")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("request_id").alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )


def pair_actions(lines: DataFrame) -> DataFrame:
    """Match each document line with the preceding action line, and report unmatched lines."""
    action_metadata = json.as_object(
        json.parse_object(when(_is_action(), col("body")))["index"]
    )
    parsed = (
        lines.filter(~_is_blank())
        .select(
            *POSITION_COLUMNS,
            _is_action().alias("is_action"),
            action_metadata.alias("target"),
        )
        .select(
            *POSITION_COLUMNS,
            "is_action",
            col("target").isNotNull().alias("is_sound"),
            json.as_string_or_null(col("target")["_index"]).alias("index_name"),
            json.as_string_or_null(col("target")["_id"]).alias("action_id"),
        )
    )
    scanned = OrderedRows.of(parsed, ["line_no"], keys=["request_id"]).scan(
        before=previous_row(
            "line_no", "is_action", "is_sound", "index_name", "action_id"
        ),
        after=next_row("is_action"),
    )
    is_document = ~col("is_action")
    action = when(is_document & col("before.is_action"), col("before"))
    status = (
        when(~is_document, "no_document")
        .when(action.isNull(), "no_action")
        .when(~action["is_sound"], "bad_action")
        .otherwise("paired")
    )
    return scanned.rows.filter(
        is_document | coalesce("after.is_action", lit(True))
    ).select(
        *POSITION_COLUMNS,
        status.alias("status"),
        action["line_no"].alias("action_line_no"),
        action["index_name"].alias("index_name"),
        action["action_id"].alias("action_id"),
    )


def _sequence_digest(position: Column, line_digest: Column) -> Column:
    """Aggregate a sequence into an order-sensitive 180-bit digest. Using sums allows partial aggregation."""
    positional_hash = sha2(concat_ws(":", position, line_digest), 256)
    hash_parts = (
        conv(substring(positional_hash, start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16, 31)
    )
    return concat_ws(":", *map(F.sum, hash_parts))


def build_request_report(lines: DataFrame) -> DataFrame:
    """Report each request's validation result, its first rejection, and the earlier request it duplicates, if any."""
    validated = validate_lines(repartition_small_input(lines)).select(
        *POSITION_COLUMNS, "verdict", sha2("body", 256).alias("line_digest")
    )
    ordered = OrderedRows.of(
        materialize(validated, "verdicts"), ["line_no"], keys=["request_id"]
    )
    is_document = ~col("verdict").isin(*NON_DOCUMENT_VERDICTS)
    rejected_line = when(is_document & (col("verdict") != ACCEPTED), col("line_no"))
    requests = materialize(
        ordered.scan(position=count_before())
        .rows.groupBy("request_id")
        .agg(
            count_if(is_document).alias("n_documents"),
            count(rejected_line).alias("n_rejected"),
            (count(rejected_line) == 0).alias("succeeded"),
            F.min(rejected_line).alias("first_rejected_line"),
            min_by("verdict", rejected_line).alias("first_verdict"),
            _sequence_digest(col("position"), col("line_digest")).alias("digest"),
        ),
        "requests",
    )
    originals = (
        requests.groupBy("digest")
        .agg(F.min("request_id").alias("original"), count("*").alias("n_copies"))
        .filter(col("n_copies") > 1)
    )
    resend_of = when(col("original") < col("request_id"), col("original"))
    return lookup_join(
        requests, with_reliable_size(originals, "originals"), "digest", "left"
    ).select(*requests.drop("digest").columns, resend_of.alias("resend_of"))
