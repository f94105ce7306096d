"""Daily release-date jobs: select unconfirmed titles, resolve dates, apply and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import release as rl
from marquee.session import read_table, run_folder
from marquee.sources.catalog import publish_snapshot

TODAY = "2026-02-15"
AS_OF = "2026-02-15 00:00:00"

TODO_COLUMNS = ["row_pos", "fc_uid", "imdb_id", "tmdb_id", "title_type", "season_number", "status",
                "premiere_date", "premiere_date_confirmed"]


def _resolved(spark: SparkSession, base: str) -> DataFrame:
    todo = rl.unreleased(read_table(spark, base, "title_master", TODO_COLUMNS))
    return rl.resolve(todo, read_table(spark, base, "film_dates"), read_table(spark, base, "season_dates"),
                      read_table(spark, base, "release_pages"))


def unreleased_titles(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows whose premiere is pending or unconfirmed: the release-date job's input."""
    return rl.unreleased(read_table(spark, base, "title_master", TODO_COLUMNS))


def page_release_dates(spark: SparkSession, base: str) -> DataFrame:
    """First written release date of each stored title page."""
    return rl.page_dates(read_table(spark, base, "release_pages"))


def resolve_release_dates(spark: SparkSession, base: str) -> DataFrame:
    """A release date, its source and the outcome for every unreleased catalog row."""
    return _resolved(spark, base)


def resolution_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rows checked, found, not found and errors of the release-date run."""
    return rl.summary(_resolved(spark, base))


APPLIED_COLUMNS = ["row_pos", "fc_uid", "status", "premiere_date", "premiere_date_confirmed"]


def apply_release_dates(spark: SparkSession, base: str, today: str = TODAY, dry_run: bool = False,
                        columns: list[str] | None = APPLIED_COLUMNS) -> DataFrame:
    """The catalog with resolved dates written in and confirmed; the audit and the new
    snapshot are written unless it is a dry run. Returns the release columns of every
    catalog row (``columns=None`` returns all)."""
    catalog = read_table(spark, base, "title_master")
    updated, audit = rl.apply(catalog, _resolved(spark, base), today, AS_OF, dry_run)
    if not dry_run:
        folder = run_folder(spark, "release_dates")
        audit.write.mode("errorifexists").parquet(f"{folder}/audit")
        written = publish_snapshot(updated, catalog.schema, f"{folder}/catalog",
                                   source_path=f"{base}/title_master.parquet")
        updated = spark.read.parquet(written)
    return updated.select(*columns) if columns else updated
