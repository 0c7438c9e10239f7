"""Year-end persona snapshots and donor transitions between personas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.arithmetic import safe_divide
from almoner.plans.donors.personas import NO_PERSONA, assign_personas
from almoner.plans.donors.profile import value_donors
from almoner.sources.locations import Location

HISTORY_SCHEMA = "account_id string, amount_total decimal(28,2), dormancy_years int, persona string, as_of_year int"
_COLUMNS = ("as_of_year", "account_id", "amount_total", "dormancy_years", "persona")


def persona_history(ledger: DataFrame, years: Sequence[int]) -> DataFrame:
    """Assign each donor's persona at the end of each year, using that year's thresholds.

    Each snapshot uses only rows dated in or before its year. All years are computed in one pass over the ledger.
    """
    snapshot_structs = ", ".join(
        f"struct({year} AS as_of_year, sum(amount) FILTER (WHERE year <= {year}) AS amount_total,"
        f" {year} - max(year) FILTER (WHERE year <= {year}) AS dormancy_years)"
        for year in years
    )
    by_account = ledger.filter(
        f"account_id IS NOT NULL AND year <= {max(years)}"
    ).groupBy("account_id")
    snapshots = by_account.agg(
        F.expr(f"array({snapshot_structs}) AS year_ends")
    ).select("account_id", F.inline("year_ends"))
    return assign_personas(value_donors(snapshots), per=["as_of_year"]).select(
        *_COLUMNS
    )


def backfill_history(ledger: DataFrame, years: Sequence[int], table: Location) -> None:
    """Overwrite the history partitions for the given years, leaving other partitions unchanged."""
    partitions = [table / f"as_of_year={year}" for year in years]
    files_before = [partition.glob("*") for partition in partitions]
    writer = persona_history(ledger, sorted(set(years))).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(table.path, "overwrite", partitionBy="as_of_year")
    # Dynamic partition overwrite skips years that no longer have donors, so clear those partitions explicitly.
    for partition, files in zip(partitions, files_before):
        if partition.glob("*") == files:
            read_history(table).drop("as_of_year").limit(0).write.parquet(
                partition.path, "overwrite"
            )


def read_history(table: Location) -> DataFrame:
    """Read the table written by ``backfill_history``."""
    return table.spark.read.schema(HISTORY_SCHEMA).parquet(table.path).select(*_COLUMNS)


def persona_migration(history: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Count accounts per persona transition, with each count's share of its source persona."""

    def get_persona_as_of(year: int) -> Column:
        return F.coalesce(
            F.max(F.when(F.col("as_of_year") == year, F.col("persona"))),
            F.lit(NO_PERSONA),
        )

    transitions = (
        history.filter(F.col("as_of_year").isin(from_year, to_year))
        .groupBy("account_id")
        .agg(
            get_persona_as_of(from_year).alias("from_persona"),
            get_persona_as_of(to_year).alias("to_persona"),
        )
        .groupBy("from_persona", "to_persona")
        .agg(F.count("*").alias("n_accounts"))
    )
    return transitions.withColumn(
        "share",
        safe_divide(
            "n_accounts", F.sum("n_accounts").over(Window.partitionBy("from_persona"))
        ),
    )
