"""A persisted search index maintained by a sync job, and text postings updated incrementally from a load log."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from docloom.jobs.sync import Sync
from docloom.model import (
    KEYWORD_FIELDS,
    NAME_FIELDS,
    NESTED_FIELDS,
    NUMERIC_FIELDS,
    PROSE_FIELDS,
    TEXT_FIELDS,
)
from docloom.operators import indexing, search
from docloom.operators.analysis import Analyzer
from docloom.operators.joins import lookup_join, build_pushdown_filter
from docloom.operators.versions import current_entries
from docloom.scratch import materialize
from docloom.session import run_concurrently
from docloom.sinks.batches import BatchTable, get_latest_batch_rows
from docloom.sinks.releases import Releases
from docloom.sinks.target import ChangeSet
from docloom.sources.catalog import Catalog

# The fields indexed in each of the four entry tables.
INDEX_FIELDS = {
    "text": TEXT_FIELDS,
    "keyword": KEYWORD_FIELDS,
    "nested": NESTED_FIELDS,
    "number": NUMERIC_FIELDS,
}

# A marker acts as a tombstone: it invalidates a film's entries and field lengths in all earlier batches.
MARKER, LENGTH = "marker", "length"
FILM_KINDS = (*INDEX_FIELDS, LENGTH, MARKER)

# Precomputed so searches avoid a full scan: the term dictionary, people by name term, and per-batch deltas
# to each field's document count and total length. Terms and people may remain after their films are removed.
TERM, PERSON, TOTAL = "term", "person", "total"


def _merge(log: DataFrame) -> DataFrame:
    is_film_row = col("kind").isin(*FILM_KINDS)
    return get_latest_batch_rows(log.filter(is_film_row), ["id"]).union(
        log.filter(~is_film_row)
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _build_text_and_length_rows(postings: DataFrame) -> DataFrame:
    """Build text and length rows in one pass. The first posting per film and field also emits the length row."""
    is_first = col("term") == F.min("term").over(Window.partitionBy("id", "field"))
    kinds = when(col("is_first"), lit(["text", LENGTH])).otherwise(lit(["text"]))
    rows = (
        indexing.with_field_lengths(postings)
        .withColumn("is_first", is_first)
        .withColumn("kind", explode(kinds))
    )
    is_text = col("kind") == "text"
    value = when(is_text, col("term")).otherwise(col("id")).alias("value")
    text_columns = (
        when(is_text, col(column)).alias(column) for column in ("tf", "positions")
    )
    return rows.select("kind", "field", value, "id", *text_columns, "n_terms")


class SearchIndex:
    """Documents and their search tables, stored in ``folder``. Table files are sorted by the lookup key ``value``.

    The tables are partitions of a single batch, so they are updated atomically. ``sync.poll`` refreshes them at
    a cost proportional to the changed documents. Each file is a segment holding the entries of a subset of films.
    It is written by the task that computes them, because entries are far more expensive to shuffle than documents.
    """

    TYPES = {
        "field": "string",
        "value": "string",
        "id": "string",
        "tf": "int",
        "positions": "array<struct<elem:int,pos:int>>",
        "elem": "int",
        "name": "string",
        "rating": "float",
        "n_terms": "bigint",
        "n_documents": "bigint",
        "kind": "string",
    }

    def __init__(self, folder: str, stop_words: DataFrame):
        spark = stop_words.sparkSession
        path = f"{folder}/entries"
        self.stop_words = stop_words
        self.table = BatchTable(
            spark, path, self.TYPES, _merge, ["kind"], ["value", "id"], in_segments=True
        )
        self.sync = Sync.under(spark, folder, forward=self.apply)

    @classmethod
    def build(cls, catalog: Catalog, stop_words: DataFrame, path: str) -> "SearchIndex":
        """Build the index from a full load. Readers see the old index until all tables are written."""
        with Releases(stop_words.sparkSession, path).new() as folder:
            cls(folder, stop_words).sync.poll(catalog)
        return cls(folder, stop_words)

    @classmethod
    def open(cls, path: str, stop_words: DataFrame) -> "SearchIndex":
        return cls(
            Releases(stop_words.sparkSession, path).require_current(), stop_words
        )

    def documents(self) -> DataFrame:
        """Return the documents as of the last indexed batch."""
        batches = self.table.batches()
        return self.sync.target.documents(
            int(batches[-1].token) if batches and batches[-1].token else None
        )

    def rows(self, kind: str, values: DataFrame | None = None) -> DataFrame:
        """Return the current rows of one table. Single-column ``values`` adds a best-effort pushdown filter."""
        predicate = col("kind") == kind
        if values is not None:
            predicate &= build_pushdown_filter("value", values)
        return (
            self._current(predicate)
            if kind in FILM_KINDS
            else self.table.read().filter(predicate)
        )

    def _current(self, predicate: Column) -> DataFrame:
        """Return the rows that match ``predicate`` and are not invalidated by a later marker."""
        batches = self.table.batches()
        rows = self.table.read(batches).filter(predicate)
        if len(batches) > 1:
            rows = get_latest_batch_rows(
                rows,
                ["id"],
                later=self.table.read(batches[1:]).filter(col("kind") == MARKER),
            )
        return rows

    def entries(self) -> DataFrame:
        """Return the current rows of all four entry tables."""
        return self._current(col("kind").isin(*INDEX_FIELDS))

    def postings(self, terms: DataFrame | None = None) -> DataFrame:
        """Return ``(field, term, id, tf, positions, n_terms)``, where ``n_terms`` is the film's field length."""
        postings = self.rows("text", terms).withColumnRenamed("value", "term")
        return postings.select("field", "term", "id", "tf", "positions", "n_terms")

    def field_totals(self) -> DataFrame:
        """Return ``(field, n_documents, mean_length)`` for each text field."""
        n_documents = F.sum("n_documents")
        mean_length = try_divide(F.sum("n_terms"), n_documents).alias("mean_length")
        return broadcast(
            self.rows(TOTAL)
            .groupBy("field")
            .agg(n_documents.alias("n_documents"), mean_length)
        )

    def apply(self, changes: ChangeSet) -> None:
        """Replace all rows of the changed films. Only the changed documents are analysed."""
        documents, ids = changes.documents, changes.documents.select("id")
        ids = ids if changes.removed is None else ids.union(changes.removed)
        name_arrays = (coalesce(field, array()) for field in NAME_FIELDS)
        names = documents.select(
            explode(array_distinct(concat(*name_arrays))).alias("text")
        )
        texts = (
            indexing.extract_document_texts(documents, PROSE_FIELDS)
            .select("text")
            .union(names)
        )
        analyzer = Analyzer.of(texts, self.stop_words)
        nested = indexing.build_nested_entries(documents)
        people = (
            nested.filter(col("person_id").isNotNull())
            .select("person_id", "name")
            .distinct()
        )
        people, old_lengths = run_concurrently(
            documents.sparkSession,
            lambda: materialize(search.person_terms(people, analyzer), "person-terms"),
            lambda: lookup_join(self.rows(LENGTH, ids), ids, "id", "left_semi"),
        )
        tables = {
            "keyword": indexing.build_keyword_entries(documents),
            "nested": nested.withColumnsRenamed(
                {"path": "field", "person_id": "value"}
            ),
            "number": indexing.build_numeric_entries(documents).withColumnRenamed(
                "value", "rating"
            ),
            MARKER: ids,
            TERM: analyzer.known_terms().toDF("value"),
            PERSON: people.withColumnsRenamed({"term": "value", "person_id": "id"}),
        }
        tagged_tables = (
            rows.withColumn("kind", lit(kind)) for kind, rows in tables.items()
        )
        batch = _union_by_name(
            _build_text_and_length_rows(
                indexing.build_text_postings(documents, analyzer)
            ),
            *tagged_tables,
        )
        staged = self.table.stage(
            self._padded(batch),
            None if changes.batch_no is None else str(changes.batch_no),
        )

        def to_deltas(rows: DataFrame, sign: int) -> DataFrame:
            return rows.select(
                "field",
                lit(sign).alias("n_documents"),
                (sign * col("n_terms")).alias("n_terms"),
            )

        totals = (
            to_deltas(staged.rows.filter(col("kind") == LENGTH), 1)
            .union(to_deltas(old_lengths, -1))
            .groupBy("field")
        )
        totals = totals.agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_terms").alias("n_terms")
        )
        self.table.commit(
            self.table.extend(
                staged, self._padded(totals.withColumn("kind", lit(TOTAL)))
            )
        )

    def _padded(self, rows: DataFrame) -> DataFrame:
        """Add any missing schema columns as typed nulls."""
        missing_columns = {
            name: lit(None).cast(self.TYPES[name])
            for name in self.TYPES
            if name not in rows.columns
        }
        return rows.withColumns(missing_columns)

    def summary(self) -> DataFrame:
        """Return ``(kind, field, n_entries, n_films, n_values)`` for every indexed field.

        Each film or value is shuffled with a bitmask of the fields it occurs in, rather than once per field.
        """
        # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
        entries = self.entries().withColumn(
            "value", coalesce("value", (col("rating") + 0).cast("string"))
        )
        pairs = (
            (kind, field) for kind, fields in INDEX_FIELDS.items() for field in fields
        )
        field_bits = [
            (lit(kind), lit(field), lit(1 << i))
            for i, (kind, field) in enumerate(pairs)
        ]
        bit_cases = (
            when((col("kind") == kind) & (col("field") == field), bit)
            for kind, field, bit in field_bits
        )
        entries_with_bit = entries.withColumn("bit", coalesce(*bit_cases))
        exploded_fields = inline(array(*(struct(*row) for row in field_bits))).alias(
            "kind", "field", "bit"
        )

        def count_distinct(column: str, alias: str) -> DataFrame:
            bitmasks = (
                entries_with_bit.dropna(subset=column)
                .groupBy(column)
                .agg(bit_or("bit").alias("bits"))
            )
            bitmasks = (
                bitmasks.groupBy("bits")
                .agg(count("*").alias(alias))
                .select("*", exploded_fields)
            )
            return bitmasks.filter(col("bits").bitwiseAND(col("bit")) > 0).select(
                "kind", "field", alias
            )

        entry_counts = entries.groupBy("kind", "field").agg(
            count("id").alias("n_entries")
        )
        counts = _union_by_name(
            entry_counts,
            count_distinct("id", "n_films"),
            count_distinct("value", "n_values"),
        ).groupBy("kind", "field")
        summary = counts.agg(
            *(F.sum(name).alias(name) for name in ("n_entries", "n_films", "n_values"))
        )
        return indexing.fill_missing_fields(summary, INDEX_FIELDS)


def _is_posting() -> Column:
    return col("kind") == "posting"


@dataclass(frozen=True)
class IndexUpdate:
    """The ids and new postings of the films indexed by one update."""

    ids: DataFrame
    postings: DataFrame


class IncrementalTextIndex:
    """Postings updated incrementally from a load log. Indexing an entry atomically replaces its film's postings.

    Each batch holds the postings of the entries it indexed, plus one marker per entry. The marker invalidates
    the film's earlier postings even if the new entry has no terms, and is used to detect stale entries.
    Postings are clustered by term and markers by film, so an update reads only the markers of the affected films.
    """

    TYPES = {
        "id": "string",
        "entry_id": "bigint",
        "field": "string",
        "term": "string",
        "tf": "int",
        "positions": "array<struct<elem:int,pos:int>>",
        "kind": "string",
    }

    def __init__(self, spark: SparkSession, path: str, stop_words: DataFrame):
        self._stop_words = stop_words
        self.table = BatchTable(
            spark,
            path,
            self.TYPES,
            lambda log: get_latest_batch_rows(log, ["id"]),
            ["kind"],
            ["term", "id"],
        )

    def update(self, entries: DataFrame, token: str | None = None) -> IndexUpdate:
        """Index the entries that are newer than their film's last indexed entry."""
        markers = self.table.read().filter(
            ~_is_posting() & build_pushdown_filter("id", entries.select("id"))
        )
        last_indexed = markers.groupBy("id").agg(F.max("entry_id").alias("indexed"))
        is_newer = col("indexed").isNull() | (col("entry_id") > col("indexed"))
        new_entries = current_entries(
            lookup_join(entries, last_indexed, "id", "left").filter(is_newer)
        )
        new_entries = materialize(new_entries, "fresh-entries")

        analyzer = Analyzer.of(
            indexing.extract_document_texts(new_entries), self._stop_words
        )
        postings = indexing.build_postings(
            indexing.extract_term_occurrences(
                new_entries, analyzer, keys=("id", "entry_id")
            )
        )
        postings = materialize(postings, "postings")
        new_markers = new_entries.select("id", "entry_id", lit("marker").alias("kind"))
        batch = postings.withColumn("kind", lit("posting")).unionByName(
            new_markers, allowMissingColumns=True
        )
        return IndexUpdate(
            new_entries.select("id"),
            self.table.append(batch, token).filter(_is_posting()),
        )

    def postings(self) -> DataFrame:
        """Return a snapshot of ``(field, term, id, tf, positions, entry_id)``, unaffected by later updates."""
        batches = self.table.batches()
        current = self.table.read(batches).filter(_is_posting())
        if len(batches) > 1:
            current = get_latest_batch_rows(
                current,
                ["id"],
                later=self.table.read(batches[1:]).filter(~_is_posting()),
            )
        return current.select("field", "term", "id", "tf", "positions", "entry_id")
