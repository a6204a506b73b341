"""Read and write price histories as CSV, one file per symbol. The symbol is stored only in the path."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closecall.session import coalesce_small_files, repartition_evenly, setting
from closecall.sources.folders import Folder
from closecall.sources.tables import file_stream_reader

# Maps each CSV header to its column name and type, in file order.
HISTORY_FIELDS = {
    "Date": ("trade_date", "date"),
    "Open": ("open_price", "double"),
    "High": ("high_price", "double"),
    "Low": ("low_price", "double"),
    "Close": ("close_price", "double"),
    "Volume": ("volume", "bigint"),
    "Dividends": ("dividends", "double"),
    "Stock Splits": ("stock_splits", "double"),
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# On local or mounted disks, Hadoop adds a hidden checksum file per file and spawns a process to set its permissions.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# History files are too small to split, so parse each one whole and avoid the parser's large default buffers.
_SMALL_FILE_OPTIONS = {"multiLine": True, "inputBufferSize": 2**14, "maxColumns": 2**8}


def write_bars(bars: DataFrame, folder: str) -> None:
    """Write each symbol's bars in date order to ``folder/symbol=<symbol>/``.

    Only the partitions for symbols in ``bars`` are overwritten. Symbols are URL-encoded, which leaves
    ordinary tickers unchanged and makes the rest safe on any file system.
    """
    csv_df = bars.select(
        F.url_encode("symbol").alias("symbol"),
        *(name for name, _ in HISTORY_FIELDS.values()),
    ).toDF("symbol", *HISTORY_FIELDS)
    (
        repartition_evenly(csv_df.repartition("symbol"), "symbol")
        .sortWithinPartitions("symbol", "Date")
        .write.partitionBy("symbol")
        .options(partitionOverwriteMode="dynamic", **_NO_CHECKSUM_OPTIONS)
        .csv(folder, mode="overwrite", header=True)
    )


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the price histories that ``write_bars`` wrote to ``folder``."""
    fields_ddl = ", ".join(
        f"`{header}` {dtype}" for header, (_, dtype) in HISTORY_FIELDS.items()
    )
    columns = [name for name, _ in HISTORY_FIELDS.values()]
    # Cap listing parallelism; Spark would otherwise launch one task per symbol folder.
    with setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        reader = spark.read.options(**_SMALL_FILE_OPTIONS)
        csv_df = reader.csv(
            folder, schema=f"{fields_ddl}, symbol string", header=True, mode="FAILFAST"
        )
    return (
        coalesce_small_files(csv_df)
        .toDF(*columns, "symbol")
        .select(F.url_decode("symbol").alias("symbol"), *columns)
    )


def has_histories(spark: SparkSession, folder: str) -> bool:
    """Return whether the price history folder exists."""
    return Folder(spark, folder).has(".")


def read_download_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw ``<symbol>.csv`` downloads under ``folder``, using the ``price_files`` schema."""
    return _load_downloads(spark.read, folder)


def stream_download_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw downloads. Spark reads each path only once, so new downloads need new subfolders."""
    return _load_downloads(file_stream_reader(spark, files_per_batch), folder)


def _load_downloads(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    files = (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .load(folder)
    )
    return files.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
        " AS written_at",
        "CAST(content AS string) AS csv_text",
    )
