"""Landed feed files: parsing, batches, quarantine and file selection.

A landed file is one row ``(file_id, file_name, modified_at, body)``; its body is the JSON text
as it arrived. Files come in three shapes:

* a top-level array of envelopes, each object element one batch;
* a combined collection ``{collection_date, date_range, total_sources, results: [...]}``, each
  object element of ``results`` one batch;
* any other object, which is one batch of type ``default``.

The body is parsed once into a ``VARIANT`` column; all extraction below uses typed
``try_variant_get`` paths, so malformed or oddly typed values become nulls instead of errors.
Parallelism follows the number of files: each file is one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from marquee.functions.dates import name_stamp


def vget(v: Column | str, path: str, dtype: str) -> Column:
    """Typed value at a JSON path of a variant; null when absent, JSON null or not castable."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, dtype)


def vhas(v: Column | str, key: str) -> Column:
    """True when the object ``v`` has ``key`` (even with a JSON null value)."""
    v = F.col(v) if isinstance(v, str) else v
    return F.variant_get(v, f"$.{key}", "variant").isNotNull()


def vis_object(v: Column | str) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def vis_array(v: Column | str) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(False))


def vfirst_present(v: Column | str, keys: list[str], dtype: str, default: Column | None = None) -> Column:
    """Value of the first key present in the object, falling back only when a key is absent."""
    v = F.col(v) if isinstance(v, str) else v
    out = F.when(F.lit(False), F.lit(None).cast(dtype))
    for k in keys:
        out = out.when(vhas(v, k), vget(v, f"$.{k}", dtype))
    return out.otherwise(default if default is not None else F.lit(None).cast(dtype))


def vfirst_nonempty_text(v: Column | str, keys: list[str]) -> Column:
    """First of ``keys`` whose text value is neither null nor ''."""
    v = F.col(v) if isinstance(v, str) else v
    vals = [vget(v, f"$.{k}", "string") for k in keys]
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for val in vals:
        out = out.when(val.isNotNull() & (val != ""), val)
    return out.otherwise(F.lit(None).cast("string"))


def file_prefix(file_name: Column) -> Column:
    """File name up to the first '_' (the default source of a file)."""
    return F.substring_index(file_name, "_", 1)


def parse_files(files: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed body, null when the body is empty or not valid JSON.

    The parser stops after the first document, so the body is parsed as the only element of an
    array; text after the document then makes it invalid. Repeated keys are valid JSON, and the
    last one holds. Rows that have ``doc`` already are left as they are.
    """
    if "doc" in files.columns:
        return files
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    only = F.variant_get(whole, "$[1]", "variant").isNull()
    return files.withColumn("doc", F.when(only, F.variant_get(whole, "$[0]", "variant")))


def quarantine(files: DataFrame) -> DataFrame:
    """Landed rows whose body cannot be read as JSON, with a reason; the run goes on
    without them. Valid JSON of any shape is kept."""
    parsed = parse_files(files)
    body = F.col("body")
    return (
        parsed.filter(F.col("doc").isNull())
        .select(
            "file_id", "file_name",
            F.when(body.isNull() | (F.trim(body) == ""), F.lit("empty body"))
            .otherwise(F.lit("not valid JSON (truncated or malformed)"))
            .alias("reason"),
        )
    )


def readable(files: DataFrame) -> DataFrame:
    """Parsed landed rows whose body is valid JSON."""
    return parse_files(files).filter(F.col("doc").isNotNull())


def batches(files: DataFrame, keep_doc: bool = False) -> DataFrame:
    """One row per batch of every readable landed file row (repeated files included).

    Columns: file_id, file_name, modified_at, batch_pos, shape, source, batch_type,
    category, country, element, payload. ``source`` keeps its case; ``category`` is the
    combined collection's ``_source_category``.
    """
    doc = F.col("doc")
    arr = vget(doc, "$", "array<variant>")
    results_arr = vget(doc, "$.results", "array<variant>")
    is_obj = vis_object(doc)
    has_results = is_obj & vhas(doc, "results")
    shape = (
        F.when(arr.isNotNull(), F.lit("array"))
        .when(has_results, F.lit("results"))
        .when(is_obj, F.lit("object"))
    )
    elements = (
        F.when(arr.isNotNull(), arr)
        .when(has_results, F.coalesce(results_arr, F.array().cast("array<variant>")))
        .when(is_obj, F.array(doc))
    )
    keep = ["file_id", "file_name", "modified_at"] + (["doc"] if keep_doc else [])
    exploded = (
        readable(files)
        .select(*keep, shape.alias("shape"), F.posexplode_outer(elements).alias("batch_pos", "element"))
        .filter(F.col("element").isNotNull() & vis_object("element"))
    )
    e = F.col("element")
    src = vget(e, "$.source", "string")
    source = (
        F.when(F.col("shape") == "array", F.coalesce(src, F.lit("unknown")))
        .when(F.col("shape") == "results", F.coalesce(src, file_prefix(F.col("file_name"))))
        .otherwise(file_prefix(F.col("file_name")))
    )
    batch_type = F.when(F.col("shape") == "object", F.lit("default")).otherwise(
        F.coalesce(vget(e, "$.type", "string"), vget(e, "$.endpoint", "string"), F.lit("default")))
    return exploded.select(
        *keep,
        F.col("batch_pos").cast("int").alias("batch_pos"),
        "shape",
        source.alias("source"),
        batch_type.alias("batch_type"),
        vget(e, "$._source_category", "string").alias("category"),
        vget(e, "$.country", "string").alias("country"),
        e.alias("element"),
        payload_of(e).alias("payload"),
    )


def payload_of(element: Column) -> Column:
    """The ``data`` of an envelope, or the envelope itself if it has none."""
    return F.when(vhas(element, "data"), F.variant_get(element, "$.data", "variant")).otherwise(element)


def store_batches(batches: DataFrame, target: str, partition_by: list[str]) -> DataFrame:
    """Write batches once, parsed, and continue from the files. Their payload is part of the
    element and is not written twice."""
    batches.drop("payload").write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return read_batches(batches, target)


def read_batches(like: DataFrame, path: str) -> DataFrame:
    """Stored batches with the columns of ``like``."""
    stored = like.sparkSession.read.schema(like.drop("payload").schema).parquet(path)
    return stored.withColumn("payload", payload_of(F.col("element"))).select(like.columns)


def landed_folder(reader: DataFrameReader | DataStreamReader, folder: str, day: str | None = None) -> DataFrame:
    """Landed-file rows of the JSON files in ``folder`` and the folders within, as a table
    (``spark.read``) or as a stream (``spark.readStream``).

    ``file_id`` is a hash of the file's path, and ``modified_at`` its modification time. ``day``
    (yyyyMMdd) keeps the files whose name carries it, and no others are opened.
    """
    options = {"wholetext": True, "recursiveFileLookup": True, "pathGlobFilter": f"*{day or ''}*.json"}
    meta = F.col("_metadata")
    return reader.format("text").options(**options).load(folder).select(
        F.xxhash64(meta.file_path).alias("file_id"), meta.file_name.alias("file_name"),
        meta.file_modification_time.cast("timestamp_ntz").alias("modified_at"), meta.file_path.alias("path"), F.col("value").alias("body"))


def batch_count(doc: Column) -> Column:
    """Number of batches in a parsed body, by the same shape rules as ``batches``: object
    elements of a top-level array or of ``results``, else 1 for any other object."""
    def objects(arr: Column) -> Column:
        return F.size(F.filter(F.coalesce(arr, F.array().cast("array<variant>")), lambda x: vis_object(x)))
    arr = vget(doc, "$", "array<variant>")
    is_obj = vis_object(doc)
    return (
        F.when(arr.isNotNull(), objects(arr))
        .when(is_obj & vhas(doc, "results"), objects(vget(doc, "$.results", "array<variant>")))
        .when(is_obj, F.lit(1))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def record_count(payload: Column) -> Column:
    """The router's record count of a payload: array length; an object's ``data`` length
    (1 when not an array); an object's ``changes`` length; otherwise 1."""
    data_arr = vget(payload, "$.data", "array<variant>")
    changes_arr = vget(payload, "$.changes", "array<variant>")
    arr = vget(payload, "$", "array<variant>")
    is_obj = vis_object(payload)
    return (
        F.when(arr.isNotNull(), F.size(arr))
        .when(is_obj & vhas(payload, "data"), F.coalesce(F.size(data_arr), F.lit(1)))
        .when(is_obj & vhas(payload, "changes"), F.coalesce(F.size(changes_arr), F.lit(1)))
        .otherwise(F.lit(1))
        .cast("bigint")
    )


def files_for_day(files: DataFrame, day: str) -> DataFrame:
    """Landed files whose name carries ``day`` (yyyyMMdd), as a date-restricted run reads."""
    return files.filter(F.col("file_name").contains(day))


def newest_names(files: DataFrame, prefix: str, n: int) -> DataFrame:
    """The ``n`` greatest distinct file names starting with ``prefix``, each with the row of
    smallest file_id for a repeated name. Returns (file_id, file_name, name_rank)."""
    named = files.filter(F.col("file_name").startswith(prefix)).select("file_id", "file_name")
    first_row = named.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
    # orderBy + limit plans as a distributed top-n (each partition keeps n rows); only
    # those n rows are ranked afterwards.
    top = first_row.orderBy(F.col("file_name").desc()).limit(n)
    w = Window.orderBy(F.col("file_name").desc())
    return top.withColumn("name_rank", F.row_number().over(w))


def rows_by_id(files: DataFrame, ranks: dict[int, int], rank_col: str = "name_rank") -> DataFrame:
    """Landed rows whose file_id is a key of ``ranks`` (a handful of ids), with their rank.

    The ids enter the plan as a literal ``IN`` list, which the Parquet reader pushes down,
    so only row groups holding those files are read and their bodies are never scanned in
    bulk.
    """
    if not ranks:
        return files.limit(0).withColumn(rank_col, F.lit(None).cast("int"))
    rank = F.when(F.lit(False), F.lit(None).cast("int"))
    for fid, r in ranks.items():
        rank = rank.when(F.col("file_id") == fid, F.lit(r))
    return files.filter(F.col("file_id").isin(list(ranks))).withColumn(rank_col, rank)


def newest_files_by_prefix(files: DataFrame, wanted: dict[str, int]) -> dict[str, DataFrame]:
    """Landed rows of the newest file names for several prefixes at once: ``wanted`` maps a
    name prefix to how many distinct names to keep. Each prefix is a distributed top-n over the
    narrow (file_id, file_name) projection, all in one job; only the chosen ids
    (at most the sum of the counts) come back to the driver."""
    newest = [newest_names(files, p, n).select(F.lit(p).alias("prefix"), "file_id", "name_rank") for p, n in wanted.items()]
    chosen = reduce(DataFrame.union, newest).collect() if newest else []
    return {p: rows_by_id(files, {r["file_id"]: r["name_rank"] for r in chosen if r["prefix"] == p})
            for p in wanted}


def newest_files(files: DataFrame, prefix: str, n: int) -> DataFrame:
    """Landed rows (with bodies) of the ``n`` newest file names for ``prefix``.

    The names are chosen from the narrow (file_id, file_name) projection; only the ``n``
    chosen ids come back to the driver.
    """
    chosen = newest_names(files, prefix, n).collect()
    return rows_by_id(files, {r["file_id"]: r["name_rank"] for r in chosen})


def run_stamp(file_name: Column) -> Column:
    return name_stamp(file_name)
