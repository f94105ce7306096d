"""Catalog snapshots: the schema guard and the snapshot writer.

A catalog is never rewritten in place. Every publish writes a new folder of Snappy-compressed
Parquet, refuses the folder it was read from, and leaves older snapshots as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.session import same_path


class SchemaGrowthError(ValueError):
    """Raised when a catalog to publish has columns its base schema lacks."""


def added_columns(candidate: T.StructType, base: T.StructType) -> list[str]:
    """Sorted names in ``candidate`` that ``base`` lacks; order and missing columns do not
    count."""
    have = set(base.fieldNames())
    return sorted(c for c in candidate.fieldNames() if c not in have)


def publish_snapshot(df: DataFrame, base_schema: T.StructType, target: str, source_path: str | None = None,
                     changed: DataFrame | None = None, dry_run: bool = False) -> str | None:
    """Write ``df`` as a new catalog snapshot at ``target`` and return the path written.

    Refuses a schema that adds columns and a target equal to (or inside) the path the
    catalog was read from. Returns None without writing on a dry run, or when ``changed``
    (a change log) is given and empty.
    """
    extra = added_columns(df.schema, base_schema)
    if extra:
        raise SchemaGrowthError(f"catalog would gain columns: {', '.join(extra)}")
    if source_path is not None:
        src = source_path.rstrip("/")
        if same_path(target, src) or same_path(target.rstrip("/")[: len(src)], src) and \
                target.rstrip("/")[len(src): len(src) + 1] in ("", "/"):
            raise ValueError("refusing to write a catalog snapshot over its own input")
    if dry_run:
        return None
    if changed is not None and changed.isEmpty():
        return None
    df.write.mode("errorifexists").option("compression", "snappy").parquet(target)
    return target
