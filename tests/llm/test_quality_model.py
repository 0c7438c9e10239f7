"""Tests for the quality classifier, using a reference boosting implementation and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almoner.llm.additive_model import CyclicBooster
from almoner.llm.quality_model import (
    FEATURES,
    score_quality,
    extract_text_features,
    train_quality_model,
)
from almoner.llm.queries import quality_scores, read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_dir, documents
from tests.support import make_dataframe, rows, to_pandas

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, medium_dir, tmp_path
):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    scores_df = quality_scores(spark, medium_dir)
    held_out = to_pandas(scores_df.where("held_out").join(labels_df, "doc_id"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.85

    flipped_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    text_only_df = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .sort(F.desc("doc_id"))
    )
    assert rows(
        quality_scores(
            spark, write_data_dir(tmp_path, documents=text_only_df, labels=flipped_df)
        )
    ) == rows(scores_df)


def test_pairwise_term_learns_feature_interaction():
    features = np.random.default_rng(1).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(int)

    def evaluate_accuracy(booster: CyclicBooster) -> float:
        return np.mean(
            (
                booster.fit(features[:5000], labels[:5000]).probabilities(
                    features[5000:]
                )
                > 0.5
            )
            == labels[5000:]
        )

    assert (
        evaluate_accuracy(CyclicBooster(pairs=0)) < 0.6
        and evaluate_accuracy(CyclicBooster(pairs=1)) > 0.9
    )


def test_features_match_hand_computed_values_and_are_independent_of_batching():
    texts = ["go go", "", "Go go go go!\n#1", "#1"]
    batch_features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )
    actual = dict(zip(FEATURES, batch_features[2]))
    assert [
        actual[name] for name in ("stutters", "repeated_words", "line_ends", "symbols")
    ] == [0.2, 0.2, 0.4, 1 / 16]
    assert not batch_features[1].any()


def test_scores_edge_case_rows_and_treats_null_text_as_empty(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels_df = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(1001, 0), (1004, 0), (1009, 1), (1009, 1), (1005, None), (None, 1), (7, 1)],
    )
    scores = rows(
        score_quality(docs_df, train_quality_model(docs_df, labels_df)).select(
            "doc_id", "score"
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[1001] == dict(scores)[1002] < dict(scores)[1009]


def test_training_sample_is_capped_and_score_is_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, "repeated id")] * 50)
    model = train_quality_model(
        docs_df, make_dataframe(spark, LABELS_SCHEMA, [(1, 1)]), max_rows=4
    )
    assert (model.intercept, model.terms) == (pytest.approx(np.log(4.5 / 0.5)), ())
    assert (
        score_quality(
            docs_df,
            train_quality_model(docs_df, make_dataframe(spark, LABELS_SCHEMA, [])),
        )
        .first()
        .score
        == 0.5
    )


def test_booster_matches_stumps_from_exhaustive_split_search():
    rng = np.random.default_rng(7)
    features = rng.integers(0, 6, (300, 2)).astype(float)
    labels = (rng.random(300) < (features[:, 0] + 2 * (features[:, 1] > 3)) / 8).astype(
        float
    )
    log_odds = np.full(300, np.log((labels.sum() + 0.5) / (300 - labels.sum() + 0.5)))
    for column in list(features.T) * 5:
        probabilities = 1 / (1 + np.exp(-log_odds))
        residuals, weights = labels - probabilities, probabilities * (1 - probabilities)
        stumps = [(column <= threshold, column > threshold) for threshold in range(6)]
        gains = [
            sum(
                residuals[leaf].sum() ** 2 / (weights[leaf].sum() + 2)
                for leaf in leaves
            )
            for leaves in stumps
        ]
        for leaf in stumps[np.argmax(gains)]:
            log_odds[leaf] += 0.1 * residuals[leaf].sum() / (weights[leaf].sum() + 2)
    model = CyclicBooster(rounds=5, depth=1, pairs=0).fit(features, labels)
    assert model.probabilities(features) == pytest.approx(1 / (1 + np.exp(-log_odds)))
