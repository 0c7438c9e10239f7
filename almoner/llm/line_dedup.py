"""Remove boilerplate lines shared by many documents (menus, cookie notices, licences). Runs entirely in the JVM.

Texts are split on LF. Lines are compared after trimming ASCII whitespace and lowercasing A-Z. Blank lines are always
kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.functions.text import ascii_lower
from almoner.llm.frames import let, row_key, unpack_struct, sanitize_text
from almoner.llm.line_index import HASH_COLUMNS, LineIndex
from almoner.operators.joins import lookup_join
from almoner.sources.scratch import materialize, create_scratch_folder

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def drop_frequent_lines(
    documents: DataFrame, min_documents: int = 10, n_batches: int = 4
) -> DataFrame:
    """Remove from ``text`` every occurrence, including the first, of lines found in at least ``min_documents`` rows.

    All rows are returned. ``n_lines`` is the original line count and ``n_dropped`` the number of lines removed; these
    columns are overwritten if present and all others are preserved. A null or empty text counts as one empty line and
    is left unchanged. A line is counted once per row, duplicate rows are counted separately, and IDs may be null or
    duplicated. Texts are never truncated. Empty input returns an empty DataFrame.

    Rows are hash-partitioned into ``n_batches`` batches, which are added to a new index sequentially. The number of
    batches does not affect the result.
    """
    if n_batches < 1:
        raise ValueError("batches must be at least 1.")
    index = LineIndex(
        create_scratch_folder(documents.sparkSession, "line-index"), min_documents
    )
    lines = materialize(
        _hash_lines(documents).withColumn("batch", F.pmod(F.hash("row"), n_batches))
    )
    for batch_id in range(n_batches):
        index.add(
            batch_id,
            _count_documents_per_line(lines.filter(F.col("batch") == batch_id)),
        )
    return _remove_indexed_frequent_lines(documents, lines, index)


def add_and_clean_batch(
    index: LineIndex, batch_id: int, documents: DataFrame
) -> DataFrame:
    """Incrementally add a batch to a persistent index, then remove the lines that are now frequent from that batch.

    Adding a batch is idempotent. The output has the same format as ``drop_frequent_lines``.
    """
    lines = materialize(_hash_lines(documents))
    index.add(batch_id, _count_documents_per_line(lines))
    return _remove_indexed_frequent_lines(documents, lines, index)


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return ``row, high, low, line_no`` for each non-blank line, with ``is_first`` true once per row and hash."""

    def hash_line(line: Column, line_no: Column) -> Column:
        hash_cols = F.xxhash64(line).alias("high"), F.xxhash64(
            F.octet_length(line), line
        ).alias("low")
        return F.when(
            line != "",
            F.struct(F.struct(*hash_cols).alias("hash"), line_no.alias("line_no")),
        )

    def flag_first_occurrences(sorted_lines: Column) -> Column:
        def flag_line(line: Column, idx: Column) -> Column:
            return line.withField(
                "is_first",
                ~F.get(sorted_lines, idx - 1)["hash"].eqNullSafe(line["hash"]),
            )

        return F.transform(sorted_lines, flag_line)

    texts = documents.select(
        row_key().alias("row"), ascii_lower(sanitize_text()).alias("text")
    )
    normalized_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    lines = let(
        F.sort_array(F.array_compact(F.transform(normalized_lines, hash_line))),
        flag_first_occurrences,
    )
    return texts.select("row", F.inline(lines)).select(
        "row", "hash.*", "line_no", "is_first"
    )


def _count_documents_per_line(lines: DataFrame) -> DataFrame:
    return (
        lines.filter("is_first")
        .groupBy(*HASH_COLUMNS)
        .agg(F.count("*").alias("n_documents"))
    )


def _remove_indexed_frequent_lines(
    documents: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    """Remove frequent lines. Only line numbers are aggregated per document; each text is shuffled once for the join."""
    frequent_lines = lookup_join(
        lines,
        index.frequent_hashes(),
        HASH_COLUMNS,
        "semi",
        spread_by="xxhash64(row, line_no)",
    )
    lines_to_drop = frequent_lines.groupBy("row").agg(
        F.collect_set("line_no").alias("cut")
    )
    keyed_docs = documents.select(
        row_key().alias("row"), F.struct("*").alias("document")
    )
    joined = keyed_docs.join(lines_to_drop.hint("merge"), "row", "left").withColumn(
        "text", F.col("document.text")
    )
    with_lines = joined.withColumn("lines", F.split(sanitize_text(), "\n"))
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), cut), line_no -> lines[line_no])"
    cleaned = with_lines.selectExpr(
        "document",
        f"if(cut IS NULL, text, array_join({retained_lines_sql}, '\\n')) AS text",
        "CAST(size(lines) AS BIGINT) AS n_lines",
        "CAST(coalesce(array_size(cut), 0) AS BIGINT) AS n_dropped",
    )
    return unpack_struct(cleaned, "document", "text", "n_lines", "n_dropped")
