"""Replace PII with keyed surrogate values, using only DataFrame expressions."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.functions.reuse import compute_once
from closecall.llm.frames import checkpoint_and_release_shuffles, row_key
from closecall.llm.pii_detection import (
    candidate_pattern,
    contains_pii,
    classify_identifier,
    extract_name_words,
)
from closecall.llm.surrogates import (
    generate_surrogate_candidate,
    canonicalize_mention,
    apply_mention_format,
    interleave_strings,
)

_ENTITY_KEY = ["kind", "value"]
_ATTEMPTS_PER_RETRY = 16
_FORMAT_PRESERVING_PASSES = 3


def replace_pii(
    docs: DataFrame, secret: str, count_as: str = "n_replaced"
) -> DataFrame:
    """Pseudonymize the ``text`` of ``docs`` (doc_id, text, ...) and add the replacement count as ``count_as``.

    Email and IPv4 addresses, phone, card, account and social security numbers, and names are replaced
    by surrogates of the same kind, format, script and gender, derived from ``secret``. The mapping
    from entities to surrogates is one-to-one and consistent across documents.

    Texts without PII, including null and empty ones, are returned unchanged and are never shuffled.
    Duplicate rows and ids are preserved. Other columns pass through, but an existing ``count_as``
    column is overwritten. Empty input returns an empty DataFrame.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    keyed_docs = docs.select(row_key().alias("key"), "text", F.struct("*").alias("row"))
    keyed_docs = keyed_docs.withColumn(
        "row", F.col("row").withField("text", F.lit(None).cast("string"))
    )
    has_pii = contains_pii(F.col("text"))
    clean_docs = keyed_docs.filter(~has_pii).select(
        "row", "text", F.lit(0).cast("long").alias("n_replaced")
    )

    pii_docs = keyed_docs.filter(has_pii).withColumn(
        "names", extract_name_words(F.col("text"))
    )
    pattern = candidate_pattern(F.size("names") > 0)
    pii_docs = pii_docs.withColumns(
        {
            "gaps": F.split("text", pattern),
            "cuts": F.regexp_extract_all("text", pattern, 0),
        }
    )
    pii_docs = checkpoint_and_release_shuffles(pii_docs.drop("text"))
    mentions = checkpoint_and_release_shuffles(_extract_mentions(pii_docs))

    replacement = F.coalesce(
        apply_mention_format(F.col("kind"), F.col("mention"), F.col("surrogate")),
        "mention",
    )
    replacements = (
        mentions.join(build_surrogate_table(mentions, secret), _ENTITY_KEY, "left")
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", replacement.alias("text")))
            ).alias("fillings"),
            F.count("surrogate").alias("n_replaced"),
        )
    )
    text = interleave_strings(F.col("gaps"), F.col("fillings.text")).alias("text")
    rewritten_docs = pii_docs.join(replacements, "key").select(
        "row", text, "n_replaced"
    )
    output_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField(count_as, F.col("n_replaced"))
    )
    return (
        clean_docs.unionByName(rewritten_docs)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def build_surrogate_table(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign a unique surrogate to each entity in ``mentions`` (kind, value, style).

    Each pass generates candidates and drops those already assigned or present as real values in the
    corpus. On a collision, the entity with the smallest value gets the surrogate and the others retry.
    The pool of given names is too small to exclude real ones, and a given name alone is not
    identifying, so real given names may be reused as long as no name maps to itself.
    """
    entities = (
        mentions.filter(F.col("kind").isNotNull())
        .groupBy(*_ENTITY_KEY)
        .agg(F.min("style").alias("style"))
    )
    pending = entities = checkpoint_and_release_shuffles(entities)
    real_values = entities.filter(~F.col("style.role").eqNullSafe("given")).selectExpr(
        "kind", "value AS surrogate"
    )
    assigned_dfs = []
    for pass_index in count():
        attempts = F.sequence(
            F.lit(max(0, pass_index - 1) * _ATTEMPTS_PER_RETRY),
            F.lit(pass_index * _ATTEMPTS_PER_RETRY),
        )
        widening = max(0, pass_index + 1 - _FORMAT_PRESERVING_PASSES)
        candidates = generate_surrogate_candidate(
            secret, *map(F.col, (*_ENTITY_KEY, "style", "attempt")), widening
        )
        candidates = pending.withColumn("attempt", F.explode(attempts)).withColumn(
            "surrogate", compute_once(candidates)
        )
        reserved = reduce(
            DataFrame.union,
            (df.select("kind", "surrogate") for df in assigned_dfs),
            real_values,
        )
        first_available = (
            candidates.filter("surrogate != value")
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy(*_ENTITY_KEY)
            .agg(F.min_by("surrogate", "attempt").alias("surrogate"))
        )
        assignments = first_available.groupBy("kind", "surrogate").agg(
            F.min("value").alias("value")
        )
        pass_result = checkpoint_and_release_shuffles(
            pending.join(assignments, _ENTITY_KEY, "left")
        )
        assigned_dfs.append(
            pass_result.filter(F.col("surrogate").isNotNull()).drop("style")
        )
        pending = pass_result.filter(F.col("surrogate").isNull()).drop("surrogate")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return one row per distinct document and match; ``kind`` is null for capitalised non-name words."""
    matches = pii_docs.select(
        "key", F.posexplode("cuts").alias("position", "mention")
    ).distinct()
    names = pii_docs.select("key", F.inline("names")).groupBy(
        "key", F.col("word").alias("mention")
    )
    mentions = matches.join(
        names.agg(F.min(F.struct("role", "gender")).alias("style")),
        ["key", "mention"],
        "left",
    )
    kind = F.coalesce(
        classify_identifier(F.col("mention")),
        F.when(F.col("style").isNotNull(), "name"),
    )
    return mentions.withColumn("kind", kind).withColumn(
        "value", canonicalize_mention(F.col("kind"), F.col("mention"))
    )
