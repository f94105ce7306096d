"""Release-date resolution for catalog rows whose premiere is unconfirmed or pending.

A row is resolved from the title service's film or season dates when it has a TMDB id, else
from the first written date on its latest stored web page. The page date is extracted before
any shuffle, so page bodies never move between executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.cleaning import is_empty, strip_ws
from marquee.functions.dates import first_written_date
from marquee.session import bounded_broadcast, fits_broadcast, materialize

PENDING_DATE = "9999-12-31"
OPEN_STATUSES = ["Unknown", "Upcoming"]


def unreleased(catalog: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows with the pending date, an unconfirmed flag, or status Unknown/Upcoming. A null
    flag alone does not qualify. ``limit`` keeps the first rows by row_pos."""
    cond = ((F.col("premiere_date") == PENDING_DATE)
            | (F.col("premiere_date_confirmed") == F.lit(False))
            | F.col("status").isin(OPEN_STATUSES))
    out = catalog.filter(F.coalesce(cond, F.lit(False)))
    return out.orderBy("row_pos").limit(limit) if limit else out


def page_dates(pages: DataFrame) -> DataFrame:
    """First written release date of every stored page (null when none or not a real date)."""
    return pages.select("imdb_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                        first_written_date(F.col("html")).alias("page_date"))


def latest_page_dates(pages: DataFrame, ids: DataFrame) -> DataFrame:
    """Page date of the latest fetched page of each of ``ids`` (one column). Only those pages
    are searched; of several fetched at once the latest date counts."""
    wanted = bounded_broadcast(ids.toDF("imdb_id").filter("imdb_id is not null").distinct())
    latest = pages.join(wanted, "imdb_id", "left_semi").groupBy("imdb_id").agg(F.max("fetched_at").alias("fetched_at"))
    found = page_dates(pages.join(bounded_broadcast(latest), ["imdb_id", "fetched_at"], "left_semi"))
    return found.groupBy("imdb_id").agg(F.max("page_date").alias("page_date"))


def resolve(todo: DataFrame, films: DataFrame, seasons: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolved date, source and outcome for every row of ``todo``.

    Film rows with a TMDB id take the film release date and TV season rows the season's air
    date (source TMDB); otherwise, or when that date is empty, an IMDb id starting 'tt'
    takes its latest page date (source IMDB). Empty dates count as none; of several dates for
    one film or season the earliest counts.
    """
    f = films.where(~is_empty("release_date")).groupBy("tmdb_id").agg(F.min("release_date").alias("film_date"))
    s = seasons.where(~is_empty("air_date")).groupBy("tmdb_id", "season_number").agg(
        F.min("air_date").alias("season_date"))
    t = todo.select("row_pos", "fc_uid", "tmdb_id", "title_type", "season_number",
                    strip_ws(F.col("imdb_id")).alias("page_key"))
    p = latest_page_dates(pages, t.filter(F.col("page_key").startswith("tt")).select("page_key")).withColumnRenamed("imdb_id", "page_key")
    j = t.join(f, "tmdb_id", "left").join(s, ["tmdb_id", "season_number"], "left").join(p, "page_key", "left")
    tmdb_date = (F.when(F.col("tmdb_id").isNull(), F.lit(None))
                 .when(F.col("title_type") == "film", F.col("film_date"))
                 .when((F.col("title_type") == "tv_show") & F.col("season_number").isNotNull(),
                       F.col("season_date")))
    imdb_date = F.when(F.col("page_key").startswith("tt"), F.date_format("page_date", "yyyy-MM-dd"))
    new_date = F.coalesce(tmdb_date, imdb_date)
    source = F.when(tmdb_date.isNotNull(), F.lit("TMDB")).when(imdb_date.isNotNull(), F.lit("IMDB"))
    return j.select("row_pos", "fc_uid", new_date.alias("new_date"), source.alias("source"),
                    F.when(new_date.isNotNull(), F.lit("FOUND")).otherwise(F.lit("NOT_FOUND")).alias("outcome"))


def apply(catalog: DataFrame, resolved: DataFrame, today: str, as_of: str, dry_run: bool = False
          ) -> tuple[DataFrame, DataFrame]:
    """(updated catalog, audit): every row of a resolved fc_uid gets the new date, is
    confirmed, and becomes Released when the date is on or before ``today``. When rows of
    one fc_uid resolve differently, the greatest row_pos wins. One audit row per change."""
    found = resolved.filter(F.col("outcome") == "FOUND")
    win = materialize(found.groupBy("fc_uid").agg(F.max_by(F.struct("new_date", "source"), "row_pos").alias("w"))
                      .select("fc_uid", F.col("w.new_date").alias("_new_date"), F.col("w.source").alias("_source")))
    audit = win.select("fc_uid", F.col("_new_date").alias("new_premiere_date"), F.col("_source").alias("source"),
                       F.lit(as_of).cast("timestamp_ntz").alias("timestamp"), F.lit(not dry_run).alias("applied"))
    cols = catalog.columns
    # The winners are a fraction of the catalog; broadcast when their count allows, so the wide
    # catalog is not shuffled.
    j = catalog.join(F.broadcast(win) if fits_broadcast(win) else win, "fc_uid", "left")
    hit = F.col("_new_date").isNotNull()
    updated = j.withColumns({
        "premiere_date": F.when(hit, F.col("_new_date")).otherwise(F.col("premiere_date")),
        "premiere_date_confirmed": F.when(hit, F.lit(True)).otherwise(F.col("premiere_date_confirmed")),
        "status": F.when(hit & (F.col("_new_date") <= F.lit(today)), F.lit("Released")).otherwise(F.col("status")),
    }).select(*cols)
    return updated, audit


def summary(resolved: DataFrame) -> DataFrame:
    """Rows checked, found, not found and failed, and found rows per source."""
    return resolved.agg(
        F.count("*").alias("checked"),
        F.count_if(F.col("outcome") == "FOUND").alias("found"),
        F.count_if(F.col("outcome") == "NOT_FOUND").alias("not_found"),
        F.count_if(~F.col("outcome").isin("FOUND", "NOT_FOUND")).alias("errors"),
        F.count_if((F.col("outcome") == "FOUND") & (F.col("source") == "TMDB")).alias("by_tmdb"),
        F.count_if((F.col("outcome") == "FOUND") & (F.col("source") == "IMDB")).alias("by_imdb"),
    ).select(*[F.col(c).cast("bigint") for c in ["checked", "found", "not_found", "errors", "by_tmdb", "by_imdb"]])
