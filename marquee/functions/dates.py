"""Date and time expressions: written release dates, file-name stamps, epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names as release pages write them, capitalised, January to December.
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]

# Day of one or two digits, white space of any kind (pages use no-break blanks), a month name,
# white space, a four-digit year.
WRITTEN_DATE = r"(\d{1,2})\p{IsWhite_Space}+(" + "|".join(MONTHS) + r")\p{IsWhite_Space}+(\d{4})"

# The yyyyMMdd_HHmmss stamp inside a landed file name.
NAME_STAMP = r"(\d{8}_\d{6})"


def first_written_date(html: Column) -> Column:
    """ISO date of the first 'D Month YYYY' in the text; null when that first match is not
    a real date, even if a later one is, and null when there is no match."""
    day = F.regexp_extract(html, WRITTEN_DATE, 1)
    month = F.regexp_extract(html, WRITTEN_DATE, 2)
    year = F.regexp_extract(html, WRITTEN_DATE, 3)
    text = F.concat_ws(" ", day, month, year)
    return F.when(F.coalesce(html, F.lit("")).rlike(WRITTEN_DATE),
                  F.try_to_date(text, "d MMMM yyyy"))


def name_stamp(file_name: Column) -> Column:
    """The yyyyMMdd_HHmmss text of a file name, or null."""
    s = F.regexp_extract(file_name, NAME_STAMP, 1)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def name_time(file_name: Column) -> Column:
    """The stamp in a file name as a timestamp without time zone, or null."""
    return F.try_to_timestamp(name_stamp(file_name), F.lit("yyyyMMdd_HHmmss")).cast("timestamp_ntz")


def epoch_seconds_ntz(seconds: Column) -> Column:
    """Epoch seconds as a wall-clock UTC timestamp without time zone, independent of the
    session time zone."""
    return F.timestamp_add("SECOND", seconds.cast("bigint"),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
