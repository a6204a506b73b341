"""Build packed training sequences from raw documents: filter, deduplicate, pseudonymise, mix and pack.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory. Its output is checkpointed
as Parquet in the shared directory and read back as the next stage's input.

Null and empty texts get the same score and SimHash group, contain no PII or words, and are packed as
a single EOS token. A null source is treated as a regular source. Duplicate rows get the same score and
are then deduplicated. Long texts are not truncated. Every stage except the last preserves all input
columns, regardless of name, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.llm import jobs
from closecall.llm.frames import checkpoint_and_release_shuffles
from closecall.llm.mixing import cyclic_weights, mix_sources
from closecall.llm.packing import pack_pieces
from closecall.llm.pii import replace_pii
from closecall.llm.simhash import drop_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the positive-unlabelled classifier scores below the quality threshold."""
    model = jobs.fit_quality_model_from_labels(
        docs, jobs.read_corpus_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score(F.col("text")) >= jobs.QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for the modified texts."""
    count_column = f"replaced_{uuid.uuid4().hex}"
    pseudonymised = replace_pii(
        docs, jobs.get_surrogate_secret(spark), count_as=count_column
    )
    n_chars = F.when(F.col(count_column) > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return pseudonymised.withColumn("n_chars", n_chars).drop(count_column)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies keep their doc_id."""
    return mix_sources(
        docs, cyclic_weights(jobs.SOURCE_WEIGHTS), max_repeats=jobs.MAX_REPEATS
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every document copy, returning each piece's token ids, sequence and offset."""
    return pack_pieces(
        jobs.tokenize_documents(docs).withColumn("ids_crc32", F.crc32("ids")),
        jobs.SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. See each stage's operator for edge-case handling."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs
