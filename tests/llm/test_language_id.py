"""Tests for language identification, using a reference PPM implementation and held-out documents."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almoner.llm.language_id import (
    code_lengths,
    identify_languages,
    train_language_models,
)
from almoner.llm.ppm import text_code_lengths
from almoner.llm.queries import languages, read_corpus_table
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_dir, documents, generate_text
from tests.support import assert_same, rows, to_pandas


def reference_ppm_bits(train_texts: list[str], text: str, order: int) -> float:
    """Return the code length of ``text`` in bits, computed byte by byte using PPM method C with exclusion."""

    def iter_contexts(text: str):
        data = b"\xff" * order + text.encode()
        return (
            ([data[pos - k : pos] for k in range(order, -1, -1)], data[pos])
            for pos in range(order, len(data))
        )

    context_counts, bits = defaultdict(Counter), 0.0
    for suffixes, byte in (
        step for example in train_texts for step in iter_contexts(example)
    ):
        for suffix in suffixes:
            context_counts[suffix][byte] += 1
    for suffixes, byte in iter_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, suffixes)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference(spark, order, monkeypatch):
    monkeypatch.setattr("almoner.llm.ppm._WINDOW_BYTES", 5)
    train_texts = [generate_text(1, 300), "", "été à Noël"]
    texts = [generate_text(2, 40), "", "Noé 😀 \x00", "t"]
    models = train_language_models(
        documents(spark, [(1, text, "xx") for text in train_texts]), order
    )
    actual = text_code_lengths(
        pa.array(texts), [models.trees(*models.parts)[0]], order
    )[:, 0]
    assert actual == pytest.approx(
        [reference_ppm_bits(train_texts, text, order) for text in texts]
    )


def test_rare_ngrams_are_kept_when_model_is_under_capacity(spark):
    train_texts = ["ab" * 2000, "été à Noël"]
    text = "Noël abbé"
    models = train_language_models(
        documents(spark, [(1, text, "xx") for text in train_texts]), part_entries=1024
    )
    actual = text_code_lengths(pa.array([text]), [models.trees(*models.parts)[0]], 3)[
        0, 0
    ]
    assert actual == pytest.approx(reference_ppm_bits(train_texts, text, 3))


def test_multi_part_model_code_lengths_match_reference(spark):
    train_texts = {
        "aa": generate_text(1, 3000),
        "zz": generate_text(2, 200) + " été à Noël",
    }
    texts = [generate_text(3, 40), "Noé 😀 \x00", ""]
    train_df = documents(
        spark, [(1, text, language) for language, text in train_texts.items()]
    )
    models = train_language_models(train_df, part_entries=900)
    actual = rows(
        code_lengths(documents(spark, enumerate(texts)), models).select(
            "document.doc_id", "bits"
        )
    )
    assert len(models.parts) > 3 and any(
        len(models.trees(part)) == 2 for part in models.parts
    )
    for (_, bits), text in zip(actual, texts, strict=True):
        assert bits == pytest.approx(
            [
                reference_ppm_bits([train_text], text, 3)
                for train_text in train_texts.values()
            ]
        )


def test_held_out_documents_are_identified_and_excluded_from_training(
    spark, medium_dir, tmp_path
):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    predictions_df = languages(spark, medium_dir)
    held_out = to_pandas(
        predictions_df.where("held_out").join(
            docs_df.select("doc_id", "lang"), "doc_id"
        )
    )
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() >= 0.98 and held_out.score.between(0, 1).all()
    mislabelled_df = docs_df.withColumn(
        "lang", F.expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)")
    )
    assert_same(
        languages(spark, write_data_dir(tmp_path, documents=mislabelled_df)),
        predictions_df,
    )


def test_handles_edge_case_rows_with_small_model_parts(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 34 😀", "en")])
    actual = identify_languages(
        docs_df, train_language_models(docs_df, part_entries=2048)
    )
    actual = rows(actual.select("doc_id", "lang_pred", "score"))
    assert [row for row in actual if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (1, 1001, 1002, 1003)
    ]
    assert len(actual) == len(EDGE_CASE_ROWS) + 1 and {
        (1005, "fr", 1),
        (1006, "en", 1),
        (None, "en", 1),
    } <= set(actual)


def test_tie_returns_first_language_and_empty_training_set_returns_und(spark):
    docs_df = documents(spark, [(1, "same", "zz"), (2, "same", "aa")])
    for train_df, expected in ((docs_df, ("aa", 0.5)), (docs_df.limit(0), ("und", 0))):
        assert (
            identify_languages(docs_df, train_language_models(train_df))[
                "lang_pred", "score"
            ].first()
            == expected
        )
