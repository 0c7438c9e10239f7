"""Train a text quality classifier on labelled documents and use it to score a corpus."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.additive_model import AdditiveModel, CyclicBooster
from almoner.llm.frames import broadcast_if_small, uniform_draw, sanitize_text
from almoner.llm.tasks import list_array, map_texts
from almoner.llm.words import Words, byte_set, window_fingerprints

_BYTE_CLASSES = {
    "capitals": byte_set(string.ascii_uppercase),
    "digits": byte_set(string.digits),
    "prose_marks": byte_set(".,;:'\"()-"),
    "exclamations": byte_set("!?"),
    "symbols": byte_set("#$%&*+/<=>@[\\]^_`{|}~"),
    "non_ascii": np.arange(256) >= 0x80,
}
_SENTENCE_END = byte_set(".!?")

# Byte class ratios, text size and word-level ratios. All features are language-agnostic.
FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_bytes",
    "short_words",
    "long_words",
    "sentence_ends",
    "line_ends",
    "stutters",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    booster: CyclicBooster = CyclicBooster(),
) -> AdditiveModel:
    """Fit a model on the ``FEATURES`` of the documents that have a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_rows`` labelled rows are sampled by a hash of the id. Features are collected to the driver, but
    text is not. Null labels and labels with a null or unmatched id are skipped. Labels are deduplicated;
    documents are not.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    valid_labels = valid_labels.withColumn("draw", uniform_draw("doc_id"))
    # Downsample first so that the labels are not all sent to the single task that applies the limit.
    downsampled = valid_labels.filter(
        F.col("draw") * valid_labels.count() < 2 * max_rows
    )
    train_labels = downsampled.distinct().orderBy("draw", "quality").limit(max_rows)
    examples = documents.select("doc_id", "text").join(
        broadcast_if_small(train_labels, max_rows), "doc_id"
    )

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return list_array(
            extract_text_features(texts).ravel(), [len(FEATURES)] * len(texts)
        )

    features = map_texts(
        documents.sparkSession, featurize_batch, "array<double>", sanitize_text()
    )
    featurized = examples.select("draw", "quality", features.alias("features"))
    sample = featurized.orderBy(featurized.columns).limit(max_rows).toArrow()
    feature_matrix = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return booster.fit(np.asfortranarray(feature_matrix), sample["quality"].to_numpy())


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, replacing any existing column of that name.

    Scoring uses only the text, without truncation, and treats null text as empty. No shuffle is required. Empty
    input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return documents.withColumn(
        "score",
        map_texts(documents.sparkSession, score_batch, "double", sanitize_text()),
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Texts with no words get all zeros."""
    words = Words.of(texts)
    text_ids = words.owners()
    lengths = words.ends - words.starts
    fingerprints = words.fingerprints()
    spans = zip(words.bounds[:-1], words.bounds[1:])
    byte_counts = np.array(
        [np.bincount(words.data[start:end], minlength=256) for start, end in spans]
    )

    def word_mean(ids: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(ids, weights, len(texts)) / np.maximum(words.counts, 1)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        """Return each text's duplicate n-grams per word. Sort keys hold the text index in their high bits."""
        ngram_hashes = window_fingerprints(fingerprints, n)
        start_text_ids = text_ids[: len(ngram_hashes)]
        keys = np.sort(
            (start_text_ids << 40 | (ngram_hashes >> 24).view(np.int64))[
                start_text_ids == text_ids[n - 1 :]
            ]
        )
        return word_mean(keys[1:][keys[1:] == keys[:-1]] >> 40)

    features = {
        **{
            name: byte_counts[:, mask].sum(axis=1) / np.diff(words.bounds)
            for name, mask in _BYTE_CLASSES.items()
        },
        "log_words": np.log1p(words.counts),
        "mean_word_bytes": word_mean(text_ids, lengths),
        "short_words": word_mean(text_ids, lengths <= 3),
        "long_words": word_mean(text_ids[lengths >= 15]),
        "sentence_ends": word_mean(text_ids[_SENTENCE_END[words.data[words.ends - 1]]]),
        "line_ends": word_mean(text_ids[words.line_breaks() > 0]),
        "stutters": word_mean(
            text_ids[1:][
                (fingerprints[1:] == fingerprints[:-1])
                & (text_ids[1:] == text_ids[:-1])
            ]
        ),
        "repeated_words": duplicate_ngram_ratio(1),
        "repeated_pairs": duplicate_ngram_ratio(2),
        "repeated_phrases": duplicate_ngram_ratio(5),
    }
    return np.column_stack([features[name] for name in FEATURES])
