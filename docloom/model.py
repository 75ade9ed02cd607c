"""The film document schema and its search index field mappings."""

from collections.abc import Iterable

INDEX_NAME = "movies"

# Documents per page or bulk request, and the source polling interval in seconds.
PAGE_SIZE = 100
POLL_SECONDS = 3

NAMES_TYPE = "array<string>"
PEOPLE_TYPE = "array<struct<id:string,name:string>>"
PERSON_FIELDS = ("id", "name")

# Document fields and their storage types. The schema is strict: no other field is allowed.
DOCUMENT_TYPES = {
    "id": "string",
    "imdb_rating": "double",
    "genre": NAMES_TYPE,
    "title": "string",
    "description": "string",
    "director": NAMES_TYPE,
    "actors_names": NAMES_TYPE,
    "writers_names": NAMES_TYPE,
    "actors": PEOPLE_TYPE,
    "writers": PEOPLE_TYPE,
}
DOCUMENT_FIELDS = tuple(DOCUMENT_TYPES)
CONTENT_FIELDS = tuple(field for field in DOCUMENT_FIELDS if field != "id")

# The next schema version, which makes directors searchable by id like actors and writers.
TYPES_WITH_DIRECTORS = {**DOCUMENT_TYPES, "directors": PEOPLE_TYPE}

# Roles included in a document. People in other roles still affect its modification timestamp.
LISTED_ROLES = ("actor", "writer", "director")

# Index fields. Dotted paths refer to nested fields, except "title.raw", which is the unanalysed title.
PROSE_FIELDS = ("title", "description")
NAME_FIELDS = (
    "director",
    "actors_names",
    "writers_names",
    "actors.name",
    "writers.name",
)
TEXT_FIELDS = PROSE_FIELDS + NAME_FIELDS
KEYWORD_FIELDS = ("id", "genre", "title.raw", "actors.id", "writers.id")
NESTED_FIELDS = ("actors", "writers")
NUMERIC_FIELDS = ("imdb_rating",)
RAW_SUFFIX = ".raw"


def is_array_field(field: str) -> bool:
    """Return whether a document or index field is multi-valued."""
    return DOCUMENT_TYPES[field.partition(".")[0]] in (NAMES_TYPE, PEOPLE_TYPE)


def get_document_types(columns: Iterable[str]) -> dict[str, str]:
    """Return the field types of the schema version that matches the given columns."""
    return TYPES_WITH_DIRECTORS if "directors" in columns else DOCUMENT_TYPES


def member_sorted_table_name(link_table: str) -> str:
    """Return the name of a link table's secondary copy, which is sorted by the member key."""
    return f"{link_table}_by_member"


def to_ddl(types: dict[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())
