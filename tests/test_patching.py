from docloom.plans.load_log import patch_person_names
from docloom.sinks.target import DocumentTarget
from tests.naive.bulk import FIELDS
from tests.support import assert_rows


def patched(document: dict, names: dict[str, str | None]) -> tuple[dict, int]:
    result, n_patched = dict(document), 0
    for path in ("actors", "writers"):
        result[f"{path}_names"] = None
        if document[path] is not None:
            result[path] = [
                person and {**person, "name": names.get(person["id"], person["name"])}
                for person in document[path]
            ]
            distinct_names = {person and person["name"] for person in result[path]}
            result[f"{path}_names"] = sorted(
                distinct_names, key=lambda name: (name is None, name)
            )
            n_patched += sum(
                old != new for old, new in zip(document[path], result[path])
            )
    return result if n_patched else document, n_patched


def test_patch_person_names(spark, data, tmp_path):
    edits = sorted(data.rows("catalog_edits"), key=lambda edit: edit["edit_id"])
    latest_edits = {edit["id"]: edit for edit in edits if edit["entity"] == "person"}
    names = {
        person_id: edit["name"]
        for person_id, edit in latest_edits.items()
        if edit["op"] != "delete"
    }
    results = [patched(document, names) for document in data.rows("current_entries")]

    output_columns = ("id", "actors", "writers", "actors_names", "writers_names")
    expected = [
        (*map(document.get, output_columns), n_patched)
        for document, n_patched in results
        if n_patched
    ]
    assert_rows(patch_person_names(spark, data.dir, str(tmp_path)), expected)
    stored = DocumentTarget(spark, str(tmp_path)).documents().select(*FIELDS)
    assert_rows(stored, [tuple(map(document.get, FIELDS)) for document, _ in results])
    assert patch_person_names(spark, data.dir, str(tmp_path)).isEmpty()
