import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closecall.llm.quality import fit_quality_model
from closecall.llm.quality_features import FEATURES, extract_text_features
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ~ "),
    lambda text: "\n".join([text[:40]] * 12),
    lambda text: " ".join(f"{len(word) ** 7}" for word in text.split()),
]


def make_trusted_ids_df(spark, ids):
    return spark.createDataFrame([(doc_id,) for doc_id in ids], "doc_id long")


def test_features_match_hand_computed_values():
    text = "Aa 7 # x x\nAa 7 # x x"
    rows = extract_text_features(pa.array([None, "", text, "y " * 3_000_000]))
    assert not rows[:2].any() and rows[
        3, FEATURES.index("stuttered_words")
    ] == pytest.approx(1, abs=1e-5)
    assert rows[2] == pytest.approx(
        [2 / 53, 2 / 53, 0, 2 / 53, 1 / 53, 8 / 53, 2 / 16, 0, 2 / 16, 3 / 16, 1 / 4]
    )


@pytest.mark.parametrize("good_share", [0.5, 0.85])
def test_detects_low_quality_text_without_negative_labels(spark, good_share):
    rng = random.Random(1)
    labels = [rng.random() < good_share for _ in range(1500)]
    texts = [
        (str if is_clean else rng.choice(TEXT_CORRUPTIONS))(
            generate_text(rng, rng.randint(40, 200))
        )
        for is_clean in labels
    ]
    trusted_ids = [i for i, is_clean in enumerate(labels) if is_clean and i % 3 == 0]
    docs = documents(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    )

    model = fit_quality_model(
        docs, make_trusted_ids_df(spark, [*trusted_ids, trusted_ids[0], None, -1])
    )
    scores = docs.select("doc_id", model.score(F.col("text"))).collect()
    assert model.prior == pytest.approx(good_share, abs=0.04)
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    predictions = [
        (score >= 0.3, labels[i])
        for i, score in scores
        if i in range(len(labels)) and i % 3
    ]
    assert sum(
        predicted == is_clean for predicted, is_clean in predictions
    ) >= 0.98 * len(predictions)


def test_clean_corpus_passes_quality_threshold(spark):
    rng = random.Random(2)
    docs = documents(
        spark, [(i, generate_text(rng, rng.randint(20, 200))) for i in range(600)]
    )
    model = fit_quality_model(docs, make_trusted_ids_df(spark, range(0, 600, 3)))
    assert docs.filter(model.score(F.col("text")) < 0.3).count() <= 3


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_score_defaults_to_half_without_trusted_documents(spark, rows):
    docs = documents(spark, rows)
    scores = docs.select(
        fit_quality_model(docs, make_trusted_ids_df(spark, [])).score(F.col("text"))
    ).collect()
    assert [score for (score,) in scores] == pytest.approx([0.5] * len(rows))
