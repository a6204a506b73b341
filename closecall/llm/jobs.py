"""Jobs that run each corpus operator with production parameters on a full table in a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closecall.llm.graph_search import find_nearest_neighbours
from closecall.llm.language_model import score_documents
from closecall.llm.mixing import cyclic_weights, build_mixing_plan
from closecall.llm.multi_index import group_similar_embeddings
from closecall.llm.neighbour_graph import build_neighbour_graph
from closecall.llm.packing import pack_pieces
from closecall.llm.pii import replace_pii
from closecall.llm.quality import QualityModel, fit_quality_model
from closecall.llm.secret_scan import BASE_RULES, scan_secrets
from closecall.llm.simhash import assign_simhash_groups
from closecall.llm.substrings import remove_duplicate_substrings
from closecall.llm.tokens import tokenize_into_pieces
from closecall.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# Spark config key for the secret used to generate PII surrogates. The fallback is public, so use it only for testing.
SURROGATE_SECRET_CONF = "spark.closecall.surrogate.secret"
_PUBLIC_FALLBACK_SECRET = "closecall trial key"

_log = logging.getLogger(__name__)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_neighbour_graph(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the mix, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = build_mixing_plan(
        docs, cyclic_weights(SOURCE_WEIGHTS), max_repeats=MAX_REPEATS
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in all documents with surrogate values."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return replace_pii(docs.select("doc_id", "text"), get_surrogate_secret(spark))


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Count and locate each document's secrets. Scan incrementally if a ``ledger`` directory is given."""
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"), ledger=ledger
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack tokenized documents into as few training sequences as possible, with a checksum per piece."""
    pieces = tokenize_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = assign_simhash_groups(
        read_corpus_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans found in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_words=13
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a hidden Markov model fitted on a 90% training split."""
    scored = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~is_held_out(10)
    )
    return scored.select(
        "doc_id", (~F.col("trained")).alias("held_out"), *scored.columns[2:]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model fitted on the positive labels of an 80% training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = fit_quality_model_from_labels(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(F.col("text"))
    scored = docs.select(
        "doc_id", is_held_out(5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity of at least 0.95, keeping the smallest id in each group."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold of an ``n_folds``-way split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def fit_quality_model_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model, using documents labelled good outside the held-out fold as positive examples."""
    return fit_quality_model(
        docs, labels.filter((F.col("quality") == 1) & ~is_held_out(5))
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID, wordwise=True
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the surrogate secret from the session config, or warn and return the public fallback."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, _PUBLIC_FALLBACK_SECRET)
    if secret == _PUBLIC_FALLBACK_SECRET:
        _log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_SECRET_CONF,
        )
    return secret
