"""Catalog hygiene: key profiles, repeated ids, key normalisation, empty cells, aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.cleaning import (
    imdb_catalog_key_padded, imdb_lenient, imdb_strict, is_empty, nullify_empty, strip_ws, tmdb_key,
)
from marquee.session import single_row


def key_profile(catalog: DataFrame) -> DataFrame:
    """Row count, distinct non-null ids as stored, and catalog ids held by several rows."""
    per_uid = catalog.groupBy("fc_uid").agg(F.count("*").alias("n"))
    repeated = per_uid.agg(F.count_if(F.col("fc_uid").isNotNull() & (F.col("n") > 1)).alias("repeated_fc_uids"))
    # Exact distinct counts: each is planned as its own shuffle of one narrow column.
    base = catalog.agg(
        F.count("*").alias("rows"),
        F.count_distinct("imdb_id").alias("imdb_ids"),
        F.count_distinct("tmdb_id").alias("tmdb_ids"),
        F.count_distinct("fc_uid").alias("fc_uids"),
    )
    return single_row(base, repeated).select(*[F.col(c).cast("bigint") for c in
                                             ["rows", "imdb_ids", "tmdb_ids", "fc_uids", "repeated_fc_uids"]])


def repeated_ids(catalog: DataFrame) -> DataFrame:
    """Catalog ids held by two or more rows, with the row that wins key ties (greatest
    row_pos). Keys: fc_uid as stored; imdb_id stripped (empty ignored); tmdb_id other than 0."""
    imdb = F.when(is_empty("imdb_id"), F.lit(None)).otherwise(strip_ws(F.col("imdb_id")))
    tmdb = F.when(F.col("tmdb_id") != 0, F.col("tmdb_id").cast("string"))
    keys = catalog.select("row_pos", F.array(
        F.struct(F.lit("fc_uid").alias("key_kind"), F.col("fc_uid").alias("key_value")),
        F.struct(F.lit("imdb").alias("key_kind"), imdb.alias("key_value")),
        F.struct(F.lit("tmdb").alias("key_kind"), tmdb.alias("key_value")),
    ).alias("k")).select("row_pos", F.explode("k").alias("k")).select("row_pos", "k.*") \
        .filter(F.col("key_value").isNotNull())
    return keys.groupBy("key_kind", "key_value").agg(
        F.count("*").alias("rows"), F.max("row_pos").alias("winner_row")).filter(F.col("rows") >= 2)


def normalized_keys(catalog: DataFrame) -> DataFrame:
    """Strict and lenient IMDb keys and the TMDB key of every row."""
    return catalog.select("row_pos", imdb_strict("imdb_id").alias("imdb_strict"),
                          imdb_lenient("imdb_id").alias("imdb_lenient"), tmdb_key("tmdb_id").alias("tmdb_key"))


def cleanable_columns(schema: T.StructType, skip: tuple[str, ...] = ("row_pos",)) -> list[T.StructField]:
    return [f for f in schema.fields if f.name not in skip]


def clean_empty_cells(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned catalog, cleared cells per column): empty cells become null; a cell counts
    as cleared when it was empty but not already null (NaN counts)."""
    fields = cleanable_columns(catalog.schema)
    cleaned = catalog.withColumns({f.name: nullify_empty(F.col(f.name), f.dataType) for f in fields})
    counts = catalog.agg(*[
        F.count_if(is_empty(F.col(f.name), f.dataType) & F.col(f.name).isNotNull()).alias(f.name)
        for f in fields
    ])
    stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                         F.col(f.name).cast("bigint").alias("cleared")) for f in fields]))
    return cleaned, counts.select(stack.alias("c")).select("c.*")


def canonical_names(aliases: DataFrame) -> DataFrame:
    """Resolve every stored alias to one canonical column name.

    Guide 2 overrides guide 1. A name resolves through its lower-cased, stripped form in the
    alias map; else that form when it is itself canonical; else the name as written in the
    alias map; else it stays unchanged.
    """
    amap = aliases.groupBy("alias").agg(F.max_by("canonical", "guide").alias("canonical"))
    canon = aliases.select(F.col("canonical").alias("form")).distinct().withColumn("is_canon", F.lit(True))
    names = aliases.select("alias").distinct().withColumn("form", F.lower(strip_ws(F.col("alias"))))
    by_form = amap.select(F.col("alias").alias("form"), F.col("canonical").alias("via_form"))
    by_name = amap.select("alias", F.col("canonical").alias("via_name"))
    # The alias guides are fixed lookups (about a hundred rows), so every join here is small.
    r = names.join(F.broadcast(by_form), "form", "left").join(F.broadcast(canon), "form", "left") \
        .join(F.broadcast(by_name), "alias", "left")
    resolved = F.coalesce(F.col("via_form"), F.when(F.col("is_canon"), F.col("form")), F.col("via_name"),
                          F.col("alias"))
    return r.select("alias", resolved.alias("canonical"))



def canonicalize_columns(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Rename the columns of ``df`` to their canonical catalog names.

    A name resolves as in :func:`canonical_names`: its lower-cased, stripped form in the alias
    map (guide 2 over guide 1); else that form when it is canonical; else the name as written
    in the alias map; else it stays. Only the entries for the frame's own names are looked up,
    so at most two per column reach the driver. Columns that resolve to one name are combined
    with ``coalesce`` in column order.
    """
    wanted = sorted(set(df.columns) | {c.strip().lower() for c in df.columns})
    keys = F.broadcast(df.sparkSession.createDataFrame([(w,) for w in wanted], "name string"))
    amap = {r["alias"]: r["canonical"] for r in aliases.groupBy("alias")
            .agg(F.max_by("canonical", "guide").alias("canonical"))
            .join(keys, F.col("alias") == F.col("name"), "left_semi").collect()}
    canon = {r["canonical"] for r in aliases.select("canonical").distinct()
             .join(keys, F.col("canonical") == F.col("name"), "left_semi").collect()}

    def resolve(name: str) -> str:
        form = name.strip().lower()
        if form in amap:
            return amap[form]
        if form in canon:
            return form
        return amap.get(name, name)

    # Columns are renamed by position first: names that differ only in case would be
    # ambiguous to Spark's case-insensitive resolution.
    targets: dict[str, list[str]] = {}
    for i, c in enumerate(df.columns):
        targets.setdefault(resolve(c), []).append(f"_c{i}")
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return positional.select(*[
        (F.col(cols[0]) if len(cols) == 1 else F.coalesce(*[F.col(c) for c in cols])).alias(name)
        for name, cols in targets.items()
    ])


def snapshot_diff(old: DataFrame, new: DataFrame, key: str = "row_pos",
                  columns: list[str] | None = None) -> DataFrame:
    """Every cell that differs between two snapshots of the catalog: (key, column_name,
    old_value, new_value), values as text; a row present on one side only shows its non-null
    cells against null.

    The snapshots are joined once on ``key`` and each row emits only its differing cells, so
    the wide tables are never unpivoted whole. Values compare null-safely in their own type
    (NaN equals NaN).
    """
    cols = columns or [c for c in old.columns if c != key and c in new.columns]
    o = old.select(key, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(cols)])
    n = new.select(key, *[F.col(c).alias(f"_n{i}") for i, c in enumerate(cols)])
    j = o.join(n, key, "full")
    cells = F.array_compact(F.array(*[
        F.when(~F.col(f"_o{i}").eqNullSafe(F.col(f"_n{i}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"_o{i}").cast("string").alias("old_value"),
            F.col(f"_n{i}").cast("string").alias("new_value")))
        for i, c in enumerate(cols)
    ]))
    return j.select(key, F.explode(cells).alias("c")).select(key, "c.column_name", "c.old_value", "c.new_value")


def validate(catalog: DataFrame) -> DataFrame:
    """Every row with ``failed``, the names of the rules that it fails, and ``valid``:

    * ``imdb_id``    -- 'tt' and at least seven digits, once bare digits are padded;
    * ``tmdb_id``    -- at least 1;
    * ``popularity`` -- not negative.

    Rules judge only values that are there; an empty cell fails none.
    """
    rules = [
        ("imdb_id", is_empty("imdb_id") | imdb_catalog_key_padded("imdb_id").rlike(r"^tt[0-9]{7,}\z")),
        ("tmdb_id", F.col("tmdb_id") >= 1),
        ("popularity", is_empty("tmdb_popularity", T.DoubleType()) | (F.col("tmdb_popularity") >= 0)),
    ]
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(True)), F.lit(name)) for name, ok in rules]))
    return catalog.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0)
