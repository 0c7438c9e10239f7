"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.sources.scratch import create_scratch_folder, scratch_scope

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Roughly 50 MB as a hash table of row keys.
_BROADCAST_ROWS = 500_000
_NUM_SALTS = 64


def sanitize_text(column: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Only rows with the same id and text share one."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def uniform_draw(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). It is deterministic, so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise recomputes it for each use inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unpack_struct(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Select the fields of ``struct_col`` followed by ``extra_cols``, which replace fields of the same name.

    Operators pack the caller's columns into one struct to avoid name collisions with intermediate columns.
    """
    fields = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(F.col(struct_col)[name].alias(name) for name in fields), *extra_cols
    )


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute()``, then delete the intermediate tables it wrote."""
    path = create_scratch_folder(spark, "table").path
    with scratch_scope(spark):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def broadcast_if_small(keys: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``keys`` if it is small, to avoid shuffling the texts.

    ``keys`` must have fixed-width rows, and ``max_rows`` is an upper bound on its row count.
    """
    return F.broadcast(keys) if max_rows <= _BROADCAST_ROWS else keys


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, keeping only the groups that satisfy ``having``.

    Unlike a window, this never moves a whole group to one task: aggregates are combined map-side, then joined back on
    the key and a salt derived from ``spread_by``. Each aggregate row is replicated only for the salts its group uses.
    """
    salted = df.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALTS)))
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    groups = (
        salted.groupBy(key)
        .agg(*agg_exprs, F.expr("bit_or(shiftleft(1L, salt))").alias("salts"))
        .filter(having)
    )
    replicated = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return salted.join(
        replicated.filter("getbit(salts, salt) = 1"), [key, "salt"]
    ).drop("salt", "salts")
