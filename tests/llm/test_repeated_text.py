"""Tests for repeated text removal, checked against a sequential scan that tracks previously seen units."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from almoner.llm.queries import repeated_passages
from almoner.llm.repeated_text import remove_repeated_text
from almoner.llm.text_units import Splitter
from tests.llm.corpus import EDGE_CASE_ROWS, write_data_dir, documents, generate_text
from tests.support import rows

UNIT_DELIMITER_PATTERNS = {
    "paragraph": r"\n\s*\n",
    "line": r"\n",
    "sentence": r"\n|(?<=[.!?])\s",
}


def normalize_words(words: list[str]) -> tuple[str, ...]:
    return tuple(re.sub(r"(?<=.)[.,;:!?]$", "", word.lower()) for word in words)


@pytest.mark.parametrize("unit", UNIT_DELIMITER_PATTERNS)
def test_keeps_only_first_occurrence_of_each_unit(spark, unit):
    rng = random.Random(1)
    phrases = [generate_text(n, 3) for n in range(150)] + [
        "Été 😀 chaud",
        "ÉTÉ,  😀 CHAUD",
        "menu",
    ] * 20
    delimiters = [". ", "\n", "!\r\n", "\n \n"]
    texts = [
        "".join(
            rng.choice(phrases) + rng.choice(delimiters)
            for _ in range(rng.randint(0, 9))
        )
        for _ in range(120)
    ]
    result_df = remove_repeated_text(
        documents(spark, enumerate(texts)).repartition(3), Splitter(unit)
    ).sort("doc_id")

    seen = set()
    for text, row in zip(texts, result_df.collect(), strict=True):
        expected = ""
        for segment in re.findall(
            rf"(?s)\S.*?(?:{UNIT_DELIMITER_PATTERNS[unit]}|\Z)\s*", text
        ):
            key = normalize_words(segment.split())
            expected += "" if key in seen else segment
            seen.add(key)
        assert row.text == expected
        assert (
            "".join(
                c
                for i, c in enumerate(text)
                if not any(start <= i < end for start, end in row.removed)
            )
            == expected
        )
        assert row.n_removed_words == len(text.split()) - len(expected.split())


def test_removes_passages_embedded_in_sentences_and_keeps_short_repeats(
    spark, tmp_path
):
    passages = [
        generate_text(1, 54),
        generate_text(2, 51, sentence_words=51),
        generate_text(3, 18),
    ]
    texts = [
        f"{generate_text(10 + n, 40)} {passages[n % 3]} {generate_text(20 + n, 40)}"
        for n in range(6)
    ]
    result_df = repeated_passages(
        spark, write_data_dir(tmp_path, documents=documents(spark, enumerate(texts)))
    )
    results = result_df.sort("doc_id").collect()
    assert [row.n_removed_words for row in results] == [0, 0, 0, 45, 51, 0]
    assert all(
        texts[n][start:end].strip() in passages[n % 3]
        for n, row in enumerate(results)
        for start, end in row.removed
    )


def test_removes_duplicate_lines_of_any_length_and_keeps_partial_matches(
    spark, tmp_path
):
    a, b, c, d = (generate_text(n, 18) for n in range(4))
    cases = [
        (f"{a}\nAll rights reserved.\n---", f"{a}\nAll rights reserved.\n---"),
        (f"{b}\nALL rights  reserved\r\nÉté. Menu.\n}}", f"{b}\nÉté. Menu.\n}}"),
        (
            f"{c} All rights reserved.\nÉté. Menu.\n---\n{d}",
            f"{c} All rights reserved.\n{d}",
        ),
        ("Menu.\nMenu.", "Menu.\n"),
        ("Menu.", ""),
        (a, ""),
        (" \n", " \n"),
        ("", ""),
    ]
    docs_df = documents(spark, enumerate(text for text, _ in cases))
    results = (
        repeated_passages(spark, write_data_dir(tmp_path, documents=docs_df))
        .sort("doc_id")
        .collect()
    )
    for (text, expected), row in zip(cases, results, strict=True):
        assert row.text == expected
        assert (
            "".join(
                c
                for i, c in enumerate(text)
                if not any(start <= i < end for start, end in row.removed)
            )
            == expected
        )
        assert row.n_removed_words == len(text.split()) - len(expected.split())


def test_texts_without_words_are_unchanged(spark, tmp_path):
    result_df = repeated_passages(
        spark,
        write_data_dir(
            tmp_path, documents=documents(spark, [(1, None), (2, ""), (3, "\n")])
        ),
    )
    assert rows(result_df.select("doc_id", "text", "n_removed_words")) == [
        (1, None, 0),
        (2, "", 0),
        (3, "\n", 0),
    ]


def test_removes_repeated_passages_over_fifty_words_regardless_of_sentence_boundaries(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = []
    passage_spans = []
    for n in range(400):
        sentence_ends = rng.sample(range(50), n % 4)
        passage = " ".join(
            word + "." * (i in sentence_ends)
            for i, word in enumerate(generate_text(n, 51, 99).split())
        )
        for seed in (1000 + n, 2000 + n):
            prefix, suffix = (
                generate_text(seed + offset, rng.randint(0, 60), 99)
                for offset in (0, 5000)
            )
            texts.append(f"{prefix} x{seed} {passage} x{seed} {suffix}")
            passage_spans.append(
                (start := texts[-1].index(passage), start + len(passage) + 1)
            )
    result_df = repeated_passages(
        spark, write_data_dir(tmp_path, documents=documents(spark, enumerate(texts)))
    )
    results = result_df.sort("doc_id").collect()
    assert [row.text for row in results[::2]] == texts[::2]
    for row, (start, end) in zip(results[1::2], passage_spans[1::2], strict=True):
        (span,) = row.removed
        assert (
            start <= span.start
            and span.end <= end
            and row.n_removed_words >= 51 - 2 * 10
        )


def test_sentence_of_any_length_does_not_match_itself(spark, tmp_path):
    docs_df = documents(
        spark, [(n, generate_text(n, n, sentence_words=n)) for n in range(1, 140)]
    )
    assert (
        repeated_passages(spark, write_data_dir(tmp_path, documents=docs_df))
        .filter("n_removed_words > 0")
        .isEmpty()
    )


def test_hashing_cost_is_linear_without_sentence_boundaries():
    units = Splitter("sentence", phrase_words=11).split(
        pa.array([generate_text(1, 50_000, sentence_words=50_000)])
    )
    assert (units.last - units.first).sum() < 6 * 50_000


def test_duplicates_are_ordered_by_rank_then_id_with_nulls_last(spark):
    docs_df = documents(
        spark,
        [(1, "same", None), (2, "same", "b"), (3, "same", "a"), (None, "same", "a")],
    )
    result_df = remove_repeated_text(docs_df, rank=F.col("lang")).select(
        "doc_id", "text"
    )
    assert rows(result_df) == [(1, ""), (2, ""), (3, "same"), (None, "")]


def test_edge_case_rows_and_extra_columns_are_unchanged(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = remove_repeated_text(
        docs_df, Splitter("sentence", phrase_words=11), min_words=30
    )
    assert rows(result_df.to(docs_df.drop("removed").schema)) == rows(
        docs_df.drop("removed")
    )
    assert result_df.filter("n_removed_words > 0 OR size(removed) > 0").isEmpty()


def test_lines_differing_in_sign_decimal_point_or_word_boundary_are_not_duplicates(
    spark, tmp_path
):
    original = "x = a + b\nDose: 1.5 mg\nBalance: -40\nnow here\n"
    variant = "x = a - b\nDose: 15 mg\nBalance: 40\nnowhere\n"
    docs_df = documents(
        spark, enumerate([original, variant + "X  =\ta + B\nDOSE: 1.5 mg."])
    )
    result_df = repeated_passages(spark, write_data_dir(tmp_path, documents=docs_df))
    assert rows(result_df.select("doc_id", "text")) == [(0, original), (1, variant)]


def test_line_sentence_and_phrase_deduplication_matches_sequential_scan(
    spark, tmp_path
):
    """All sentences here are too short to trigger hash-based phrase selection."""
    rng = random.Random(3)
    sentences = [
        generate_text(n, length, sentence_words=length)
        for n, length in enumerate(rng.choices(range(2, 40), k=150))
    ]

    def make_line() -> str:
        return " ".join(
            rng.choice(["", f"x{rng.random()} "]) + rng.choice(sentences)
            for _ in range(rng.randint(1, 4))
        )

    texts = ["\n".join(make_line() for _ in range(3)) for _ in range(60)]
    seen = set()
    expected = []
    for text in texts:
        words, units, start = text.split(), [], 0
        for line in text.split("\n"):
            units.append((start, start + len(line.split()), "line"))
            for sentence in re.split(r"(?<=\.) ", line):
                end = start + len(sentence.split())
                offsets = range(11, end - start, 11)
                phrase_starts = {
                    *(start + offset - 11 for offset in offsets),
                    *(end - offset for offset in offsets),
                }
                units += [
                    (start, end, "part"),
                    *((pos, pos + 11, "part") for pos in phrase_starts),
                ]
                start = end
        flags = [" "] * len(words)
        for start, end, kind in sorted(
            units, key=lambda unit: (unit[2] == "line", unit[0])
        ):
            if (key := (kind, normalize_words(words[start:end]))) in seen:
                flags[start:end] = kind[0] * (end - start)
            seen.add(key)
        removal_mask = re.sub(
            "[lp]{30,}", lambda match: "l" * len(match[0]), "".join(flags)
        )
        expected.append(
            [word for word, flag in zip(words, removal_mask) if flag != "l"]
        )
    result_df = repeated_passages(
        spark, write_data_dir(tmp_path, documents=documents(spark, enumerate(texts)))
    )
    assert [row.text.split() for row in result_df.sort("doc_id").collect()] == expected
