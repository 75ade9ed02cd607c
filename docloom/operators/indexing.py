"""Build the search index tables from documents.

Each posting depends on a single document, so documents are partitioned once, before they are exploded into
tokens, and the tokens are grouped without another shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    inline,
    inline_outer,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from docloom.functions.ratings import to_index_rating
from docloom.model import (
    KEYWORD_FIELDS,
    NESTED_FIELDS,
    NUMERIC_FIELDS,
    PROSE_FIELDS,
    RAW_SUFFIX,
    TEXT_FIELDS,
    is_array_field,
)
from docloom.operators.analysis import Analyzer
from docloom.operators.joins import fan_out_join
from docloom.operators.sizing import repartition_to_fit_memory
from docloom.scratch import materialize
from docloom.sources.catalog import Catalog


def _field_as_array(field: str) -> Column:
    value = col(field.removesuffix(RAW_SUFFIX))
    return value if is_array_field(field) else array(value)


def _pack_field_arrays(
    documents: DataFrame, fields: Iterable[str], keys: Sequence[str]
) -> DataFrame:
    field_structs = (
        struct(lit(field).alias("field"), _field_as_array(field).alias("values"))
        for field in fields
    )
    return documents.select(*keys, array(*field_structs).alias("lists"))


def _explode_field_arrays(packed_fields: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        packed_fields.select(*keys, inline_outer("lists"))
        .select(*keys, "field", posexplode("values").alias("elem", "value"))
        .filter(col("value").isNotNull())
    )


def extract_field_values(
    documents: DataFrame, fields: Iterable[str], keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return ``(keys, field, elem, value)`` for each non-null value. ``elem`` is the array index, or 0 for scalars."""
    return _explode_field_arrays(_pack_field_arrays(documents, fields, keys), keys)


def extract_document_texts(
    documents: DataFrame,
    fields: Iterable[str] = TEXT_FIELDS,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return ``(keys, field, elem, text)`` for each text value in the given fields."""
    return extract_field_values(documents, fields, keys).withColumnRenamed(
        "value", "text"
    )


def extract_film_texts(catalog: Catalog) -> DataFrame:
    """Return ``(id, field, text)`` for each title and description."""
    return extract_document_texts(catalog.film_work, PROSE_FIELDS).drop("elem")


def extract_person_texts(catalog: Catalog) -> DataFrame:
    """Return ``(id, text)`` for each person's name."""
    return catalog.person.select("id", col("full_name").alias("text"))


def extract_catalog_texts(catalog: Catalog) -> DataFrame:
    """Return all titles, descriptions and names as ``text``, with names listed once per person, not per film."""
    return (
        extract_film_texts(catalog)
        .select("text")
        .union(extract_person_texts(catalog).select("text"))
    )


def extract_term_occurrences(
    documents: DataFrame,
    analyzer: Analyzer,
    fields: Iterable[str] = TEXT_FIELDS,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return ``(keys, field, elem, pos, term)`` per term occurrence. ``keys`` must uniquely identify a document."""
    packed_fields = repartition_to_fit_memory(
        _pack_field_arrays(documents, fields, keys), *keys, size_of=documents
    )
    return analyzer.terms(
        _explode_field_arrays(packed_fields, keys).withColumnRenamed("value", "text")
    )


def compute_term_frequencies(occurrences: DataFrame) -> DataFrame:
    """Count occurrences as ``tf``. Cheaper than ``build_postings`` when positions are not needed."""
    return occurrences.groupBy(*occurrences.drop("elem", "pos").columns).agg(
        count("*").cast("int").alias("tf")
    )


def build_postings(occurrences: DataFrame) -> DataFrame:
    """Aggregate occurrences into ``tf`` and sorted ``positions``, which hold ``(elem, pos)`` or just ``pos``."""
    position = struct("elem", "pos") if "elem" in occurrences.columns else col("pos")
    keys = occurrences.drop("elem", "pos").columns
    postings = occurrences.groupBy(*keys).agg(
        sort_array(collect_list(position)).alias("positions")
    )
    return postings.select(*keys, size("positions").alias("tf"), "positions")


def build_text_postings(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Build ``(field, term, id, tf, positions)`` postings for the documents' text fields."""
    return build_postings(extract_term_occurrences(documents, analyzer)).select(
        "field", "term", "id", "tf", "positions"
    )


def with_field_lengths(postings: DataFrame) -> DataFrame:
    """Add the document's field length as ``n_terms``, so a posting can be scored without reading other postings."""
    return postings.withColumn(
        "n_terms", F.sum("tf").over(Window.partitionBy("id", "field"))
    )


def filter_by_terms(df: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Keep the occurrences or postings whose ``(field, term)`` is in ``query_terms``."""
    return fan_out_join(
        df, query_terms.select("field", "term"), ["field", "term"], "left_semi"
    )


def field_profiles(df: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Materialize the ranking statistics ``(id, field, n_terms, found)`` from occurrences or postings.

    ``n_terms`` is the total field length, and ``found`` holds ``(term, tf)`` for each match in ``query_terms``.
    """
    terms = query_terms.select(
        "field", "term", col("term").alias("wanted_term")
    ).distinct()
    profiles = (
        fan_out_join(df, terms, ["field", "term"], "left")
        .groupBy("id", "field", col("wanted_term").alias("term"))
        .agg((F.sum("tf") if "tf" in df.columns else count("*")).alias("tf"))
        .groupBy("id", "field")
        .agg(
            F.sum("tf").alias("n_terms"),
            collect_list(when(col("term").isNotNull(), struct("term", "tf"))).alias(
                "found"
            ),
        )
    )
    return materialize(profiles, "field-profiles")


def field_totals(lengths: DataFrame) -> DataFrame:
    """Return ``(field, n_documents, mean_length)``. With one row per text field, it is always safe to broadcast."""
    mean_length = (F.sum("n_terms") / count("*")).alias("mean_length")
    return broadcast(
        lengths.groupBy("field").agg(count("*").alias("n_documents"), mean_length)
    )


def idf() -> Column:
    """Compute the BM25 inverse document frequency from ``doc_freq`` and ``n_documents``."""
    return log(
        1 + (col("n_documents") - col("doc_freq") + 0.5) / (col("doc_freq") + 0.5)
    )


def compute_field_lengths(postings: DataFrame) -> DataFrame:
    """Return ``(id, field, n_terms, n_distinct_terms, relative_length)`` for each field with at least one term."""
    counts = (F.sum("tf").alias("n_terms"), count("*").alias("n_distinct_terms"))
    lengths = materialize(postings.groupBy("id", "field").agg(*counts), "lengths")
    relative_length = (col("n_terms") / col("mean_length")).alias("relative_length")
    return lengths.join(field_totals(lengths), "field").select(
        *lengths.columns, relative_length
    )


def build_term_dictionary(postings: DataFrame) -> DataFrame:
    """Return ``(field, term, doc_freq, total_freq, max_tf, idf)`` for each term.

    Grouping sets compute each field's per-term and per-document counts in one pass over the postings. The
    per-document rows have a null term.
    """
    stats = (
        postings.groupingSets(
            [["field", "term"], ["field", "id"]], "field", "term", "id"
        )
        .agg(
            count("*").alias("doc_freq"),
            F.sum("tf").alias("total_freq"),
            F.max("tf").alias("max_tf"),
        )
        .drop("id")
    )
    stats = materialize(stats, "term-tallies")
    totals = field_totals(
        stats.filter(col("term").isNull()).withColumnRenamed("total_freq", "n_terms")
    )
    return (
        stats.filter(col("term").isNotNull())
        .join(totals, "field")
        .select(*stats.columns, idf().alias("idf"))
    )


def diff_postings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(field, term, id, change, old_tf, new_tf)`` for each posting whose term frequency changed."""
    key = ["field", "term", "id"]
    before = old.select(*key, col("tf").alias("old_tf"), lit(0).alias("new_tf"))
    after = new.select(*key, lit(0).alias("old_tf"), col("tf").alias("new_tf"))
    change = (
        when(col("old_tf") == 0, "added")
        .when(col("new_tf") == 0, "removed")
        .otherwise("changed")
    )
    return (
        before.unionByName(after)
        .groupBy(*key)
        .agg(F.max("old_tf").alias("old_tf"), F.max("new_tf").alias("new_tf"))
        .filter(col("old_tf") != col("new_tf"))
        .select(*key, change.alias("change"), "old_tf", "new_tf")
    )


def build_keyword_entries(
    documents: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Return distinct ``(field, value, keys)`` entries for the exact-match keyword fields."""
    field_structs = (
        struct(
            lit(field).alias("field"),
            array_distinct(_field_as_array(field)).alias("values"),
        )
        for field in KEYWORD_FIELDS
    )
    return (
        documents.select(*keys, inline(array(*field_structs)))
        .select("field", explode("values").alias("value"), *keys)
        .filter(col("value").isNotNull())
    )


def build_nested_entries(documents: DataFrame) -> DataFrame:
    """Flatten nested people into one ``(id, path, elem, person_id, name)`` row each."""
    return extract_field_values(documents, NESTED_FIELDS).select(
        "id",
        col("field").alias("path"),
        "elem",
        col("value.id").alias("person_id"),
        "value.name",
    )


def build_numeric_entries(documents: DataFrame) -> DataFrame:
    """Return ``(field, value, id)`` for each rating, converted to the 32-bit float used by range filters."""
    values = extract_field_values(documents, NUMERIC_FIELDS).withColumn(
        "value", to_index_rating(col("value"))
    )
    return values.filter(col("value").isNotNull()).select("field", "value", "id")


def fill_missing_fields(
    summary: DataFrame, fields: dict[str, Sequence[str]]
) -> DataFrame:
    """Add zero-filled rows for the ``(kind, field)`` pairs missing from ``summary``."""
    pairs = [
        struct(lit(kind).alias("kind"), lit(field).alias("field"))
        for kind, names in fields.items()
        for field in names
    ]
    all_fields = summary.sparkSession.tvf.inline(array(*pairs))
    return all_fields.join(summary, ["kind", "field"], "left").fillna(0)
