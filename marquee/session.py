"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows up to which a derived side table is broadcast after it has been counted.
BROADCAST_ROW_LIMIT = 1_000_000
# Bytes of its values, about, up to which it is.
BROADCAST_BYTE_LIMIT = 64_000_000


def build_session(app: str = "marquee", master: str | None = None,
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the catalog jobs.

    Adaptive execution stays on so shuffle partition counts and skewed joins are re-planned
    from runtime statistics; the web UI is off because jobs run unattended.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.showConsoleProgress", "false")
        # Intermediate results cut with checkpoint() are removed once no longer referenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for snapshots, ledgers and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local
    session that names none (as in a test) gets a fresh folder of its own; on a cluster an
    unset folder is an error, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one stored table, projected to ``columns`` so the Parquet reader prunes."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from there.

    Used for small intermediate results that several later steps read (a feed, the merge
    candidates, a side table being sized). Unlike a cache it holds no executor memory and
    survives the loss of executors, and the plans built on it stay short.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` by column into a new folder under the shared root and continue from there.

    For large intermediate results: compressed, and each later step reads only its columns.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def row_limit(spark: SparkSession) -> int:
    """Broadcast row limit: ``marquee.broadcast.rowLimit`` when set, else the default."""
    return int(spark.conf.get("marquee.broadcast.rowLimit", str(BROADCAST_ROW_LIMIT)))


def measure(df: DataFrame) -> tuple[int, int]:
    """Number of rows of ``df`` and about how many bytes their values take."""
    def width(field: T.StructField):
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.octet_length(field.name)
        nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType, T.VariantType))
        return F.octet_length(F.to_json(F.struct(field.name))) if nested else F.lit(8)

    total = sum((F.coalesce(width(f), F.lit(0)).cast("long") for f in df.schema), F.lit(0).cast("long"))
    rows, size = df.agg(F.count("*"), F.sum(total)).first()
    return rows, size or 0


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """Whether the stored table ``df`` is small enough, in rows and bytes, to be broadcast."""
    rows, size = measure(df)
    return rows <= (row_limit(df.sparkSession) if limit is None else limit) and size <= BROADCAST_BYTE_LIMIT


def bounded_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Broadcast ``df`` only after measuring it; above ``limit`` rows or ``BROADCAST_BYTE_LIMIT``
    it is left to a shuffle join.

    Use for side tables whose size follows a feed rather than the catalog, so the bound is
    checked on the real data instead of assumed. The table is materialized before it is
    counted, so the count and the join compute it once.
    """
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.replace("file://", "").replace("file:", "")
        return os.path.normpath(p)
    return norm(a) == norm(b)


def single_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row summaries with distinct columns into one row.

    The frames are stacked (each filling only its own columns) and folded with a global
    ``first(ignorenulls)``, so no join is needed to put the figures side by side.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])
