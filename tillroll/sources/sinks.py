"""Report sinks: JSON Lines, header-less CSV or Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.session import work_dir

REPORT_FORMATS = ("json", "csv", "parquet")


def write_report(df: DataFrame, path: str, fmt: str = "json", mode: str = "errorifexists") -> str:
    """Write a report folder and return its path.

    ``json`` writes JSON Lines (NULL fields are omitted), ``csv`` writes CSV
    without a header, and any other format name writes Parquet. CSV values
    keep their leading and trailing spaces (store keys differ by them), an
    empty string is written as ``""`` and NULL as an empty field. By default
    an existing folder is an error, so a report is never silently replaced.
    Tasks write their own part files; nothing is collected to the driver.
    """
    writer = df.write.mode(mode)
    if fmt == "json":
        writer.json(path)
    elif fmt == "csv":
        (writer.option("ignoreLeadingWhiteSpace", "false")
         .option("ignoreTrailingWhiteSpace", "false").csv(path))
    else:
        writer.parquet(path)
    return path


def stored_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared work folder and return the stored rows."""
    return df.sparkSession.read.parquet(write_report(df, work_dir(df.sparkSession, name), "parquet"))
