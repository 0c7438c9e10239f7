"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row document cell draw salt _salt host path rule verdict page node label digest sketch unit cut originals "
    "score piece start length item kept failed n_words topic probability secrets removed quality features a.b"
).split()

_SYLLABLES = "ba ne ti or un al es the in ko mi ra su de lo".split()


def generate_text(seed: int, n_words: int, sentence_words: int = 9) -> str:
    """Generate sentences of random pseudo-words. Different seeds produce texts with almost no overlap."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + "." * (i % sentence_words == 0) for i, word in enumerate(words, start=1)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


# Covers nulls in every column, empty and blank text, special characters, very long text, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (1001, None, "en", "odd", None),
    (1002, "", None, "odd", 0),
    (1003, " \t\r\n\x0b\x0c ", "en", None, 7),
    (1004, "one", "en", "odd", 3),
    (
        1005,
        "😀 İß\u00a0x\u2028y\x1cz \x00 ÉCOLE ΟΔΟΣ e\u0301 東京 <|endoftext|> 1 2\n1 2\n\n1 2\n",
        "fr",
        "odd",
        9,
    ),
    (1006, generate_text(1006, 200_000), "en", "long", None),
    (1007, "w" * 20_000, "en", "long", None),
    (None, generate_text(1008, 60), "en", "long", None),
    (1009, generate_text(1009, 60), "en", "long", None),
    (1009, generate_text(1009, 60), "en", "long", None),
    (1009, generate_text(1010, 60), None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return with_conflicting_columns(make_dataframe(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_data_dir(data_dir, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_duckdb_query(sql: str, data_dir: str, table_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        return pa.table(connection.sql(sql))


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]
