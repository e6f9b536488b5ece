"""Keep the current version of keyed records and merge new versions into a table.

The current version of a key is the row with the greatest ordering columns,
nulls lowest. Ties on the ordering columns are broken by the remaining columns,
so the choice is deterministic. Taking a maximum is associative, commutative
and idempotent: merging the same updates twice, or any split of them in any
order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` columns (nulls lowest).

    A single aggregation of ``max(struct(order..., rest...))`` per key: one
    shuffle on the key, with map-side partial maxima. Rows with text are sorted by
    key for it, as a hash aggregate cannot hold text.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_v")
    picked = df.groupBy(key).agg(best)
    return picked.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in df.columns])


def merge_versions(table: DataFrame | None, updates: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The table after merging ``updates``: new keys are inserted, older versions replaced."""
    combined = updates if table is None else table.unionByName(updates)
    return latest_versions(combined, key, order)


NODE_VERSION_ORDER = ["last_activity_at", "active_revision_id"]

# A later export wins; records from before the first export have no number. Within an
# export, the record with the greatest reputation and badge counts is kept.
USER_VERSION_ORDER = ["export_no", "reputation", "gold", "silver", "bronze"]
USER_COLUMNS = ["author_id", "reputation", "gold", "silver", "bronze", "export_no"]


def current_forum_nodes(nodes: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """One current version per ``node_id``: latest ``last_activity_at``, then ``active_revision_id``."""
    return merge_versions(table, nodes, "node_id", NODE_VERSION_ORDER)


def current_forum_users(users: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """One current record per non-null ``author_id``: latest ``export_no``, then greatest reputation and badges.

    Records without an ``export_no`` column are older than any exported one.
    """
    merged = merge_versions(None if table is None else numbered(table), numbered(users), "author_id", USER_VERSION_ORDER)
    return merged.where(F.col("author_id").isNotNull())


def numbered(users: DataFrame) -> DataFrame:
    """User records with an ``export_no``, null for those that come without one."""
    if "export_no" not in users.columns:
        users = users.withColumn("export_no", F.lit(None).cast("bigint"))
    return users.select(USER_COLUMNS)


def user_history(records: DataFrame) -> DataFrame:
    """How each user's record changed: ``author_id, valid_from, valid_to, reputation, gold, silver, bronze``.

    ``records`` has an ``export_no``, null for records older than any export. Of an author's records in one export,
    the one with the greatest reputation and badge counts holds. A row stands for the exports from ``valid_from``
    to before ``valid_to``, null for the latest; exports that changed nothing add no row. Rows without
    ``author_id`` are left out. The result depends only on the set of records, not on their order.
    """
    values = ["reputation", "gold", "silver", "bronze"]
    best = F.max(F.struct(*values)).alias("best")
    held = numbered(records).where(F.col("author_id").isNotNull()).groupBy("author_id", "export_no").agg(best)
    in_order = Window.partitionBy("author_id").orderBy(F.asc_nulls_first("export_no"))
    changed = held.withColumn("before", F.lag("best").over(in_order)).where(~F.col("best").eqNullSafe(F.col("before")))
    return changed.select(
        "author_id", F.col("export_no").alias("valid_from"), F.lead("export_no").over(in_order).alias("valid_to"), "best.*"
    )
