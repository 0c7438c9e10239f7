"""Shared test helpers for building small tables, running DuckDB queries and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import takewhile
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from almoner.session import session_settings
from almoner.sources.locations import Location
from almoner.sources.tables import SCHEMAS


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a small DataFrame. ``schema`` is a DDL string or an input table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_text_file(folder: Location, name: str, text: str) -> Location:
    (folder / name).write_text(text)
    return folder / name


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last. Float columns are compared last to tolerate rounding error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.field(i).type),
    )

    def sort_key(row: tuple) -> list[tuple]:
        return [(True, 0) if row[i] is None else (False, row[i]) for i in column_order]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, column types and rows match, within floating-point tolerance."""
    is_spark = isinstance(expected, DataFrame)
    schema = (
        expected.schema
        if is_spark
        else from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    )
    assert actual.schema.simpleString() == schema.simpleString()
    actual_rows = rows(actual)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


@dataclass
class ExecutionStats:
    """The physical plan of each action and the total number of Spark jobs."""

    plans: list[str] = field(default_factory=list)
    jobs: int = 0

    def passes_over(self, file_name: str) -> int:
        """Count the actions that scan the named file or directory."""
        return sum(f"/{file_name}]" in plan for plan in self.plans)


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[ExecutionStats]:
    """Record stats for all Spark SQL executions in the block, including sampling and intermediate tables."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return (executions.apply(i) for i in reversed(range(executions.size())))

    stats = ExecutionStats()
    baseline_id = next(
        (execution.executionId() for execution in iter_newest_first()), -1
    )
    with session_settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
        yield stats
    for execution in takewhile(
        lambda execution: execution.executionId() > baseline_id, iter_newest_first()
    ):
        stats.plans.append(execution.physicalPlanDescription())
        stats.jobs += execution.jobs().size()


def to_pandas(result: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert a result to pandas, casting decimals to floats for numerical checks."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return table.to_pandas().astype(
        {
            column.name: float
            for column in table.schema
            if pa.types.is_decimal(column.type)
        }
    )
