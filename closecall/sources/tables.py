"""Parquet input tables and their declared schemas. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from closecall.sources.folders import Folder

_FETCHES_SCHEMA = "fetch_id bigint, link string, fetched_at timestamp_ntz, http_status int, html string"

SCHEMAS = {
    "price_bars": (
        "bar_id bigint, symbol string, bar_time string, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint, dividends double, "
        "stock_splits double, fetched_at timestamp_ntz"
    ),
    "price_files": "file_id bigint, file_name string, written_at timestamp_ntz, csv_text string",
    "ticker_entries": "entry_no bigint, entry_key string, entry_json string",
    "news_hits": (
        "hit_id bigint, symbol string, link string, published date, media string, "
        "headline string, seen_at timestamp_ntz"
    ),
    "news_pages": _FETCHES_SCHEMA,
    "blog_pages": _FETCHES_SCHEMA,
    "sentiment_rows": "date_text string, ticker string, sentiment int",
    "sentiment_requests": "request_id bigint, symbol string, start_date date, end_date date",
    "lexicon_terms": "term string, valence double",
    "idiom_terms": "term string, valence double",
    "context_words": "word string, effect string",
    "stop_words": "word string",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files for table ``name`` as they arrive in ``folder``."""
    return (
        file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name]).parquet(folder)
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def validate_table_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the stored table does not match its declared schema. Extra columns are allowed.

    Reading with an explicit schema fills missing columns with nulls, which could be mistaken for dirty data.
    """
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    errors = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected_type = field.dataType.simpleString()
        if actual_types.get(field.name) not in (
            expected_type,
            expected_type.removesuffix("_ntz"),
        ):
            errors.append(
                f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'absent')}"
            )
    if errors:
        raise SchemaMismatchError(f"{name}: {'; '.join(errors)}")


def check_tables(spark: SparkSession, data_dir: str) -> None:
    """Validate the schema of every input table that has data in ``data_dir``."""
    for name in SCHEMAS:
        if Folder(spark, table_path(data_dir, name)).size():
            validate_table_schema(spark, data_dir, name)
