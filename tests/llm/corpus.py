"""Small synthetic corpora and reference implementations of the operators' shared helpers."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row size copies n value kind node score fingerprint blob_id spans origin rank before salt draw "
    "trained features trusted names anchor block search cell repeat"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    " Two\x0bWORDS ",
    "ÄÖ Ünï cödé 😀   ΣΑΣ 漢字\x1c\x85end",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba de ki lo mu ra ten sor vi pa"
) -> str:
    """Generate synthetic sentences from random syllables."""
    syllable_pool = syllables.split()
    text = " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        + rng.choices(["", ",", "."], [20, 1, 2])[0]
        for _ in range(n_words)
    )
    return re.sub(r"(^|\. )(\w)", lambda match: match[1] + match[2].upper(), text)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, source]) rows and add conflicting columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def embeddings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def make_invalid_vectors(first_id: int, dim: int) -> list[tuple]:
    padding = [1.0] * (dim - 1)
    vectors = [
        None,
        [],
        [0.0] * dim,
        [None, *padding],
        [np.nan, *padding],
        [-np.inf, *padding],
    ]
    return list(enumerate(vectors, first_id))


def reference_connected_components(nodes, edges) -> dict:
    """Compute connected components by propagating the minimum label until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def uses_broadcast(df: DataFrame) -> bool:
    return "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()
