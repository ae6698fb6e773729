"""Flat export of the sightings table for spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Export headers in column order; the labels are German, as users of the sheet expect.
EXPORT_HEADERS = ("MAC", "RSSI", "Name", "Distanz", "Service UUID", "Herstellerdaten", "Zeitstempel")

#: Text is kept as stored; a quote inside a field is doubled, as spreadsheets expect.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


#: Rows of one file; a spreadsheet holds 1,048,576 with the header.
FILE_ROWS = 1_000_000


def export_frame(df: DataFrame) -> DataFrame:
    """All rows as seven labelled columns; time cut to seconds (UTC text)."""
    cols = [F.col("mac"), F.col("rssi"), F.col("name"), F.col("distance"), F.col("service_uuid"),
            F.col("manufacturer_data"), F.date_format(F.to_utc_timestamp("ts", F.current_timezone()), "yyyy-MM-dd HH:mm:ss")]
    return df.select(*[c.alias(h) for c, h in zip(cols, EXPORT_HEADERS)])


def export_sightings(df: DataFrame, path: str) -> None:
    """Write the export as CSV files with a header line, each of at most ``FILE_ROWS`` rows.

    Fields may hold line breaks, so a file is read back in one piece; its size must not grow with the table.
    """
    export_frame(df).write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back, all columns as text."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
