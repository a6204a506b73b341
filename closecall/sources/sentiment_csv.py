"""The daily sentiment flags as a ``Date,Ticker,Sentiment`` CSV that runs keep appending to."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from closecall.sources.csv_format import CSV_OPTIONS
from closecall.sources.folders import SUCCESS_MARKER_OPTIONS, Folder


def read_sentiment(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or folder using the ``sentiment_rows`` schema, without validating the rows.

    ``multiline`` allows quoted line breaks, at the cost of reading each file in a single task.
    """
    return (
        spark.read.options(multiLine=multiline, **CSV_OPTIONS)
        .csv(path, schema="Date string, Ticker string, Sentiment string")
        .selectExpr(
            "Date AS date_text",
            "Ticker AS ticker",
            "try_cast(Sentiment AS int) AS sentiment",
        )
    )


def append_sentiment(flags: DataFrame, folder: str, run_id: str) -> None:
    """Append ``flags`` to the CSV folder as new files, exactly once per ``run_id``.

    Files are staged in a hidden subfolder and then moved into place. A retry restarts an interrupted
    write, resumes an interrupted move, and is a no-op if the run already completed.
    """
    target = Folder(flags.sparkSession, folder)
    success_glob = f"_runs/{run_id}/*/_SUCCESS"
    if not target.find(success_glob):
        csv_df = flags.select("sentiment_date", "symbol", "sentiment").toDF(
            "Date", "Ticker", "Sentiment"
        )
        csv_df.write.options(**CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(
            f"{target.path}/_runs/{run_id}/{uuid.uuid4()}"
        )
    staging_dir = posixpath.dirname(target.find(success_glob)[0])
    for path in target.find(f"{staging_dir}/part-*"):
        target.rename(path, posixpath.basename(path))
