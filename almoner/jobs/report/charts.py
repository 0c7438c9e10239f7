"""Build the data for the report's charts from its written output tables."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.jobs.report.analyses import OUTPUTS
from almoner.jobs.report.folders import OutputFolder
from almoner.plans.churches.series import stack_series


def campaign_panels(outputs: OutputFolder) -> DataFrame:
    """Return ``panel, position, item, value`` for the four campaign charts. Each source table has only a few rows."""
    giving_rank = F.row_number().over(
        Window.orderBy(F.desc("total_gifts_7d"), "campaign_id")
    )
    panels = [
        outputs.read("campaign_summary").select(
            "side", "position", "campaign_id", "num_opens"
        ),
        outputs.read("campaign_gifts_7d").select(
            F.lit("gifts_7d"), giving_rank, "campaign_id", "total_gifts_7d"
        ),
    ]
    if "opens_by_persona" in outputs.latest_outputs():
        panels.append(
            outputs.read("opens_by_persona").select(
                F.lit("persona_opens"), "rank", "persona", "opens"
            )
        )
    combined = reduce(DataFrame.union, panels).toDF(
        "panel", "position", "item", "value"
    )
    return combined.withColumn("value", F.col("value").cast("decimal(38,2)"))


def church_series(outputs: OutputFolder) -> DataFrame:
    """Return ``series, period, total, church, not_church`` for the three church charts."""
    return stack_series(**{name: outputs.read(name) for name in OUTPUTS["church"]})
