"""Parse the raw opportunities export into typed ledger rows, the input to every giving analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.dates import parse_date
from almoner.functions.numbers import parse_amount, parse_plain_number
from almoner.operators.layout import repartition_if_unsplittable
from almoner.sources.tables import read_table

# Close dates outside this range are treated as data entry errors.
_VALID_YEAR_RANGE = (1678, 2261)

_PARSERS = {"amount": parse_amount, "close_date": parse_date}


def parse_close_date(text: Column) -> Column:
    """Parse a close date using the same rules as ``parse_ledger``."""
    return _null_if_out_of_range(parse_date(text))


def _null_if_out_of_range(date_col: Column) -> Column:
    return F.when(F.year(date_col).between(*_VALID_YEAR_RANGE), date_col)


def is_closed() -> Column:
    """Return whether payment was received: the probability is ``100%`` or a plain number equal to 100."""
    probability = F.col("probability")
    return F.coalesce(
        probability.isin("100%", "100") | (parse_plain_number(probability) == 100),
        F.lit(False),
    )


def parse_ledger(opportunities: DataFrame) -> DataFrame:
    """Parse ``amount`` and ``close_date`` where present, and derive ``year`` and ``month`` from the date.

    A single-row generator acts as an optimizer barrier, so filters on parsed columns do not re-evaluate the
    parsers. Filters on other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in opportunities.columns if name not in _PARSERS]
    parsed_cols = [
        parse(F.col(name)).alias(name)
        for name, parse in _PARSERS.items()
        if name in opportunities.columns
    ]
    ledger = opportunities.select(
        *passthrough_cols, F.inline(F.array(F.struct(*parsed_cols)))
    )
    if "close_date" not in opportunities.columns:
        return ledger
    return with_year_and_month(
        ledger.withColumn("close_date", _null_if_out_of_range(F.col("close_date")))
    )


def with_year_and_month(opportunities: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` to opportunities whose amounts and dates are already parsed."""
    return opportunities.withColumns(
        {"year": F.year("close_date"), "month": F.month("close_date")}
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the opportunities table from ``data_dir`` and apply ``parse_ledger``."""
    return parse_ledger(
        repartition_if_unsplittable(
            read_table(spark, data_dir, "opportunities"), "account_id"
        )
    )


def closed_opportunities(ledger: DataFrame) -> DataFrame:
    """Filter to closed rows, regardless of account, date or amount."""
    return ledger.filter(is_closed())


def gifts(ledger: DataFrame) -> DataFrame:
    """Filter to rows with an account, a date and a positive amount, whether pledged or received."""
    return ledger.filter(
        "account_id IS NOT NULL AND close_date IS NOT NULL AND amount > 0"
    )


def received_gifts(ledger: DataFrame) -> DataFrame:
    """Filter to closed ``gifts``."""
    return closed_opportunities(gifts(ledger))
