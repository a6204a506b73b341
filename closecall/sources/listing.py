"""Read the symbol listing: a single JSON object with one member per entry, in priority order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read the listing entries in file order, using the ``ticker_entries`` schema.

    A single JSON object cannot be split across tasks, so use the table for very large listings.
    """
    entries = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(entries))
        .selectExpr(
            "CAST(pos AS bigint) AS entry_no", "key AS entry_key", "value AS entry_json"
        )
    )
