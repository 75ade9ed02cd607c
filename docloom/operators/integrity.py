"""Integrity checks for link table errors that documents would mask as dropped rows, deduplicated rows or nulls."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, when

from docloom.operators.joins import lookup_join
from docloom.operators.nesting import Branch, NestingSpec, Tables


def _select_keys(df: DataFrame, key: str, prefix: str) -> DataFrame:
    return df.select(
        col(key).alias(f"{prefix}_id"), lit(True).alias(f"{prefix}_exists")
    )


def _find_branch_violations(
    spec: NestingSpec, branch: Branch, tables: Tables
) -> DataFrame:
    links = tables[branch.link_table].select(
        col(branch.root_ref).alias("root_id"),
        col(branch.member_ref).alias("member_id"),
        (col(branch.role) if branch.role else lit(None).cast("string")).alias("role"),
    )
    link_counts = links.groupBy(*links.columns).agg(count("*").alias("n_rows"))
    roots = _select_keys(tables[spec.root_table], spec.key, "root")
    members = _select_keys(tables[branch.member_table], branch.member_key, "member")
    joined = lookup_join(link_counts, roots, "root_id", "left", keys_like=links)
    joined = lookup_join(joined, members, "member_id", "left", keys_like=links)

    checks = {
        "unknown_root": col("root_exists").isNull(),
        "unknown_target": col("member_exists").isNull(),
        "repeated": col("n_rows") > 1,
    }
    roles = {field.role for field in branch.lists}
    if None not in roles:
        checks["unlisted_role"] = col("role").isNull() | ~col("role").isin(
            sorted(roles)
        )
    violation = explode(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return joined.select(
        lit(branch.link_table).alias("link_table"),
        *links.columns,
        violation.alias("problem"),
        "n_rows",
    ).filter(col("problem").isNotNull())


def find_link_violations(spec: NestingSpec, tables: Tables) -> DataFrame:
    """Return one ``(link_table, root_id, member_id, role, problem, n_rows)`` row per distinct link and violation."""
    return reduce(
        DataFrame.unionByName,
        (_find_branch_violations(spec, b, tables) for b in spec.branches),
    )
