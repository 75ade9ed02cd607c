from datetime import UTC, datetime

from docloom.jobs.search_index import IncrementalTextIndex, SearchIndex
from docloom.plans import index, streams
from docloom.sources.tables import read_table
from tests.naive.bulk import as_float32
from tests.naive.index import TEXT_FIELDS, Index, index_of
from tests.naive.text import Chain
from tests.support import assert_rows


def test_inverted_index(spark, data):
    assert_rows(index.inverted_index(spark, data.dir), index_of(data).postings())


def test_term_dictionary(spark, data):
    naive = index_of(data)
    expected = [
        (field, term, len(counts), sum(counts), max(counts), naive.idf(field, term))
        for field in TEXT_FIELDS
        for term, counts in naive.frequencies(field).items()
    ]
    assert_rows(index.term_dictionary(spark, data.dir), expected)


def test_field_lengths(spark, data):
    naive = index_of(data)
    expected = [
        (
            film,
            field,
            naive.length(field, film),
            len(terms),
            naive.length(field, film) / naive.mean_length(field),
        )
        for field in TEXT_FIELDS
        for film, terms in naive.films(field).items()
    ]
    assert_rows(index.field_lengths(spark, data.dir), expected)


def test_corpus_index(spark, data):
    analyzer = Chain(data.rows("stop_words"))
    postings = {}
    for row in data.rows("documents"):
        for pos, term in analyzer.terms(row["text"]):
            postings.setdefault((term, row["doc_id"]), []).append(pos)
    assert_rows(
        index.corpus_index(spark, data.dir),
        [(*key, len(positions), positions) for key, positions in postings.items()],
    )


def test_search_index_build(spark, data):
    films = {film["id"]: film for film in data.rows("loadable_documents")}
    entries = {("text", field): [] for field in TEXT_FIELDS}
    entries |= {
        ("keyword", field): []
        for field in ("id", "genre", "title.raw", "actors.id", "writers.id")
    }
    for field, term, key, *_ in index_of(data, "loadable_documents").postings():
        entries["text", field].append((key, term))
    for row in data.rows("keyword_index"):
        if row["id"] in films:
            entries["keyword", row["field"]].append((row["id"], row["value"]))
    for path in ("actors", "writers"):
        entries["nested", path] = [
            (key, person["id"])
            for key, film in films.items()
            for person in film[path] or []
        ]
    ratings = {key: film["imdb_rating"] for key, film in films.items()}
    entries["number", "imdb_rating"] = [
        (key, as_float32(value)) for key, value in ratings.items() if value is not None
    ]
    expected = [
        (
            *field,
            len(pairs),
            len({key for key, _ in pairs}),
            len({value for _, value in pairs} - {None}),
        )
        for field, pairs in entries.items()
    ]
    assert_rows(index.search_index_build(spark, data.dir), expected)


def test_rebuild_overwrites_index(spark, datasets, tmp_path):
    for name in ("awkward-1", "awkward-2"):
        index.search_index_build(spark, datasets(name).dir, str(tmp_path))
    stored = SearchIndex.open(
        str(tmp_path), read_table(spark, datasets(name).dir, "stop_words")
    )
    assert_rows(
        stored.postings().drop("n_terms"),
        index_of(datasets(name), "loadable_documents").postings(),
    )


def test_synced_index_matches_full_rebuild(spark, data, tmp_path):
    films = {film["id"]: film for film in data.rows("sync_after_edits")}

    def make_entry(
        kind: str, field: str, key: str, value: str | None = None, **extra_fields
    ) -> tuple:
        details = map(extra_fields.get, ("tf", "positions", "elem", "name", "rating"))
        return kind, field, key, value, *details, films[key]["run_no"]

    postings = index_of(data, "sync_after_edits").postings()
    expected = [
        make_entry("text", field, key, term, tf=tf, positions=pos)
        for field, term, key, tf, pos in postings
    ]
    for key, film in films.items():
        keywords = {"id": [key], "genre": film["genre"], "title.raw": [film["title"]]}
        for path in ("actors", "writers"):
            people = film[path] or []
            keywords[f"{path}.id"] = [person["id"] for person in people]
            expected += [
                make_entry("nested", path, key, p["id"], elem=n, name=p["name"])
                for n, p in enumerate(people)
            ]
        expected += [
            make_entry("keyword", field, key, value)
            for field in keywords
            for value in set(keywords[field]) - {None}
        ]
        if film["imdb_rating"] is not None:
            expected.append(
                make_entry(
                    "number", "imdb_rating", key, rating=as_float32(film["imdb_rating"])
                )
            )
    assert_rows(index.search_index_sync(spark, data.dir, str(tmp_path)), expected)

    stored = SearchIndex.open(str(tmp_path), read_table(spark, data.dir, "stop_words"))
    stored.table.compact()
    assert_rows(stored.postings().drop("n_terms"), postings)


def test_index_incremental_update(spark, data, tmp_path):
    log = sorted(data.rows("loaded_movies"), key=lambda entry: entry["entry_id"])
    initial_entries = {
        entry["id"]: entry
        for entry in log
        if entry["loaded_at"] < datetime(2023, 9, 1, tzinfo=UTC)
    }
    rebuilt = index_of(data, "current_entries")
    old, new = (
        {posting[:3]: posting[3] for posting in naive.postings()}
        for naive in (Index(list(initial_entries.values()), rebuilt.chain), rebuilt)
    )
    expected = [
        (
            *key,
            "added" if key not in old else "changed" if key in new else "removed",
            old.get(key, 0),
            new.get(key, 0),
        )
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert_rows(
        index.index_incremental_update(spark, data.dir, str(tmp_path)), expected
    )
    stored = IncrementalTextIndex(
        spark, str(tmp_path), read_table(spark, data.dir, "stop_words")
    )
    assert_rows(stored.postings().drop("entry_id"), rebuilt.postings())


def test_stream_index_refresh(spark, data):
    entry_ids = {
        entry["id"]: entry["entry_id"] for entry in data.rows("current_entries")
    }
    expected = [
        (*posting[:4], entry_ids[posting[2]])
        for posting in index_of(data, "current_entries").postings()
    ]
    assert_rows(streams.stream_index_refresh(spark, data.dir), expected)
