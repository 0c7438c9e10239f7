"""Tests for learned topics, checked against ground-truth topics. The language vocabularies are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.llm.mixing import plan_mix, smoothed_marginals
from almoner.llm.topics import LearnedTopics, TopicModel
from almoner.sources.scratch import materialize
from tests.llm.corpus import documents
from tests.support import make_dataframe, rows, to_pandas


@pytest.fixture(scope="module")
def planted() -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows whose true topic is ``doc_id % 4``.
    Each text samples equally from its language's vocabulary and its topic's vocabulary.
    """
    rng = random.Random(7)
    vocabularies = {
        key: ["".join(rng.choices("abcdefgh", k=7)) for _ in range(60)]
        for key in ("en", "fr", None, 0, 1, 2, 3)
    }
    records = []
    for i in range(1200):
        lang, (topic,) = rng.choice(["en", "en", "fr", None]), rng.choices(
            range(4), [8, 4, 2, 1]
        )
        text = " ".join(
            rng.choices(
                vocabularies[lang] + vocabularies[topic], k=rng.randint(80, 300)
            )
        )
        records.append((4 * i + topic, text, lang, rng.choice(["web", "web", "books"])))
    return records


def fit_and_label_topics(docs_df, topics: LearnedTopics) -> list[tuple]:
    features_df = materialize(
        docs_df.select("doc_id", topics.features().alias("topic"))
    )
    return rows(topics.fit(features_df, "topic").label(features_df, "topic"))


def test_recovers_true_topics_across_languages_regardless_of_partitioning(
    spark, planted
):
    docs_df = documents(spark, planted)
    actual = fit_and_label_topics(docs_df, LearnedTopics(4))
    matches = Counter((doc_id % 4, topic) for doc_id, topic in actual).most_common(4)
    assert (
        len({topic for (_, topic), _ in matches})
        == len({true_topic for (true_topic, _), _ in matches})
        == 4
    )
    assert sum(n for _, n in matches) >= 0.98 * len(planted)
    assert fit_and_label_topics(docs_df.repartition(5), LearnedTopics(4)) == actual


def test_mix_meets_targets_with_learned_topics(spark, planted):
    plan = to_pandas(plan_mix(documents(spark, planted), smoothed_marginals()))
    for name, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.9)):
        values = plan[name].fillna("none")
        weights = plan.n_tokens.groupby(values).sum() ** exponent
        actual_shares = (plan.probability * plan.n_tokens).groupby(values).sum() / (
            0.5 * plan.n_tokens.sum()
        )
        assert dict(actual_shares) == pytest.approx(
            dict(weights / weights.sum()), abs=0.002
        )
    purity = (plan.doc_id % 4).groupby(plan.topic).agg(
        lambda true_topics: true_topics.value_counts().max()
    ).sum() / len(plan)
    assert purity >= 0.98


def test_features_are_signed_counts_of_distinct_words(spark):
    words = [
        "alpha",
        "école",
        "東京都",
        *(f"{a}{b}z" for a in "abcdef" for b in "abcdef"),
    ]
    buckets = [
        bucket
        for (bucket,) in rows(
            make_dataframe(spark, "word string", zip(words)).select(
                F.pmod(F.hash("word"), 16)
            )
        )
    ]
    positive, negative = np.bincount(buckets, minlength=16).reshape(8, 2).T
    docs_df = documents(
        spark, [(1, f"{' '.join(words)}, ALPHA École of 12345"), (2, None), (3, "a 1")]
    )
    actual = dict(
        rows(docs_df.select("doc_id", LearnedTopics(dimensions=8).features()["words"]))
    )
    assert actual == {
        1: np.rint(
            1000 * (positive - negative) / np.linalg.norm(positive - negative)
        ).tolist(),
        2: [0] * 8,
        3: [0] * 8,
    }


@pytest.mark.parametrize("n_topics", [1, 3, 8])
def test_assigns_topic_with_largest_dot_product(spark, n_topics):
    rng = np.random.default_rng(n_topics)
    base_vectors = np.array(
        [[1000, 0, 0, 0], [600, 800, 0, 0], [500, 500, 500, 500], [100, 300, 300, 900]]
    )
    vectors = rng.permuted(np.repeat(base_vectors, 100, axis=0), axis=1) * rng.choice(
        [-1, 1], (400, 4)
    )
    centroids = rng.choice(vectors, n_topics)
    records = [
        (n, {"language": ["en"], "words": vector})
        for n, vector in enumerate(vectors.tolist())
    ]
    features_df = make_dataframe(
        spark,
        "n long, topic struct<language: array<string>, words: array<int>>",
        records,
    )
    model = TopicModel(
        make_dataframe(spark, "_language array<string>, _usual array<int>", []),
        centroids.tolist(),
    )
    expected = [f"topic_{i}" for i in (vectors @ centroids.T).argmax(axis=1)]
    assert rows(model.label(features_df, "topic")) == list(enumerate(expected))


def test_texts_without_words_default_to_first_topic(spark):
    docs_df = documents(
        spark, [(1, None), (2, "", "en"), (2, "", "en"), (3, "a 1", "fr")]
    )
    assert fit_and_label_topics(docs_df, LearnedTopics()) == [
        (1, "topic_0"),
        (2, "topic_0"),
        (2, "topic_0"),
        (3, "topic_0"),
    ]
