"""Apply person renames to stored documents without rereading the source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    map_from_arrays,
    map_values,
    map_zip_with,
    size,
    struct,
    transform,
)

from docloom.model import NESTED_FIELDS
from docloom.operators.edits import is_delete
from docloom.operators.indexing import build_nested_entries
from docloom.operators.joins import lookup_join
from docloom.operators.nesting import distinct_names
from docloom.operators.ranking import latest_per_key
from docloom.operators.sizing import broadcast_if_small, with_reliable_size


def get_person_renames(edits: DataFrame) -> DataFrame:
    """Return ``(person_id, new_name)`` from each person's latest edit, unless that edit is a delete."""
    person_edits = edits.filter(col("entity") == "person").select(
        "id", "edit_id", "op", "name"
    )
    latest_upserts = latest_per_key(person_edits, ["id"], "edit_id").filter(
        ~is_delete()
    )
    return latest_upserts.select(
        col("id").alias("person_id"), col("name").alias("new_name")
    )


def _patch_list(path: str) -> Column:
    """Apply ``patches`` to the list at ``path``. Both are keyed by index, so a long list is patched in one pass."""
    patches = F.filter("patches", lambda patch: patch["path"] == path)
    new_by_index = map_from_arrays(patches["elem"], patches["person"])
    old_by_index = map_from_arrays(transform(path, lambda _, index: index), path)
    return map_values(
        map_zip_with(old_by_index, new_by_index, lambda _, old, new: coalesce(new, old))
    )


def patch_names(documents: DataFrame, renames: DataFrame) -> DataFrame:
    """Apply ``renames`` and return only the changed documents, with the number of changed names as ``n_patched``.

    The name lists are recomputed from the patched objects. All other columns are unchanged.
    """
    person = struct(col("person_id").alias("id"), col("new_name").alias("name"))
    patches = (
        lookup_join(
            build_nested_entries(documents),
            with_reliable_size(renames, "renames"),
            "person_id",
        )
        .filter(~col("name").eqNullSafe(col("new_name")))
        .groupBy("id")
        .agg(
            collect_list(struct("path", "elem", person.alias("person"))).alias(
                "patches"
            )
        )
    )
    return (
        documents.join(broadcast_if_small(with_reliable_size(patches, "patches")), "id")
        .withColumns({path: _patch_list(path) for path in NESTED_FIELDS})
        .withColumns(
            {
                f"{path}_names": distinct_names(col(f"{path}.name"))
                for path in NESTED_FIELDS
            }
        )
        .select(*documents.columns, size("patches").alias("n_patched"))
    )
