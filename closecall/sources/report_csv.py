"""Read and write daily stock pick reports as CSV, one file per date with symbols in listing order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from closecall.sources.csv_format import CSV_OPTIONS
from closecall.sources.folders import Folder

# Maps each CSV header to its column name and type, in file order.
REPORT_FIELDS = {
    "Stock": ("symbol", "string"),
    "PredictedClose": ("predicted_close", "double"),
    "ActualOpen": ("actual_open", "double"),
    "ActualClose": ("actual_close", "double"),
    "RMSE": ("rmse", "double"),
    "SentimentValue": ("signal", "double"),
    "PredictedStockToBuy": ("predicted_buy", "int"),
    "PredictedStockToSell": ("predicted_sell", "int"),
    "ActualStockToBuy": ("actual_buy", "int"),
    "ActualStockToSell": ("actual_sell", "int"),
    "ActualDailyChange": ("actual_change", "double"),
}
REPORT_COLUMNS = [name for name, _ in REPORT_FIELDS.values()]


def write_report(report: DataFrame, folder: str, in_parts: bool = False) -> None:
    """Write ``report`` to ``folder/as_of=<date>/``, overwriting only the partitions for its dates.

    By default, a single task writes one file per date. With ``in_parts``, each date is written in
    parallel as multiple files whose names sort in listing order.
    """
    partitioned_df = (
        report.repartitionByRange("as_of", "entry_no")
        if in_parts
        else report.repartition("as_of")
    )
    (
        partitioned_df.sortWithinPartitions("as_of", "entry_no")
        .selectExpr(
            "as_of",
            *(f"{name} AS {header}" for header, (name, _) in REPORT_FIELDS.items()),
        )
        .write.partitionBy("as_of")
        .options(partitionOverwriteMode="dynamic", **CSV_OPTIONS)
        .csv(folder, mode="overwrite")
    )


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reports in ``folder``, taking each report's date from its partition path."""
    fields_ddl = ", ".join(
        f"{header} {dtype}" for header, (_, dtype) in REPORT_FIELDS.items()
    )
    return (
        spark.read.options(multiLine=True, **CSV_OPTIONS)
        .csv(folder, schema=f"{fields_ddl}, as_of date", mode="FAILFAST")
        .toDF(*REPORT_COLUMNS, "as_of")
        .select("as_of", *REPORT_COLUMNS)
    )


def list_report_dates(spark: SparkSession, folder: str) -> set[date]:
    """Return the dates that have a report in ``folder``."""
    return {
        date.fromisoformat(name.removeprefix("as_of="))
        for name in Folder(spark, folder).find("as_of=*")
    }
