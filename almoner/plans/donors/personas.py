"""Six donor personas: three tiers of lifetime giving, each split into active and dormant donors."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.operators.distribution import (
    distribution_near_quantiles,
    cumulative_distribution,
    quantile,
)
from almoner.operators.joins import lookup_join, with_scalar_columns
from almoner.operators.kmeans import refine_clusters, standardize
from almoner.operators.layout import coalesce_if_small
from almoner.operators.sharing import add_pushdown_barrier
from almoner.plans.donors.profile import full_profile, value_donors
from almoner.plans.donors.standing import (
    SKETCH_ACCURACY,
    donor_distribution,
    with_percentile_ranks,
)
from almoner.sources.scratch import materialize, materialize_with_totals

# Report label for the third of donors in each value tier.
_TIER_SHARES = {"high": "Top", "medium": "Middle", "low": "Lowest"}


@dataclass(frozen=True)
class Persona:
    name: str
    tier: str
    active: bool
    group: str

    @property
    def description(self) -> str:
        dormancy, state = ("low", "active") if self.active else ("high", "dormant")
        return f"{_TIER_SHARES[self.tier]} 33% amount, {dormancy} dormancy ({self.tier} value, {state} donors)"


# Persona names and colour groups used by fundraisers.
PERSONAS = (
    Persona("Gary", "high", active=True, group="Gold"),
    Persona("Ryan", "medium", active=True, group="Green"),
    Persona("Yara", "low", active=True, group="Light Blue"),
    Persona("Laura", "high", active=False, group="Purple"),
    Persona("Peter", "medium", active=False, group="Dark Blue"),
    Persona("Beth", "low", active=False, group="Red"),
)

# Maps each threshold to its measure and quantile. The tiers are not exact thirds.
CUT_POINTS = {
    "amount_q33": ("amount_total", Decimal("0.33")),
    "amount_q67": ("amount_total", Decimal("0.67")),
    "dormancy_median": ("dormancy_years", Decimal("0.50")),
}
SEGMENTATION_MEASURES = ("amount_total", "dormancy_years")

# Sentinel for "no persona" in tables that include non-donors.
NO_PERSONA = "none"


def persona_attribute(attribute: str) -> Column:
    """Look up the ``group`` or ``description`` for the ``persona`` column."""
    names, values = zip(
        *((persona.name, getattr(persona, attribute)) for persona in PERSONAS)
    )
    return F.map_from_arrays(F.lit(list(names)), F.lit(list(values)))[F.col("persona")]


def thresholds_from_distribution(
    distribution: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Compute one row of exact thresholds (per group) from a distribution of the segmentation measures."""
    return distribution.groupBy(*per).agg(
        *(quantile(*spec).alias(name) for name, spec in CUT_POINTS.items())
    )


def compute_thresholds(donors: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute exact thresholds for ``donors``. All input columns are evaluated, so pass only those needed."""
    quantile_levels = [level for _, level in CUT_POINTS.values()]
    return thresholds_from_distribution(
        distribution_near_quantiles(
            donors, SEGMENTATION_MEASURES, quantile_levels, per
        ),
        per,
    )


def estimate_thresholds(
    donors: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Estimate the thresholds using quantile sketches."""
    return donors.agg(
        *(
            F.percentile_approx(
                F.col(measure).cast("double"), float(level), accuracy
            ).alias(name)
            for name, (measure, level) in CUT_POINTS.items()
        )
    )


def classify(
    donors: DataFrame, thresholds: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add the threshold columns, ``persona`` and ``persona_group``. Donors with no dated rows are dropped.

    The low tier is checked first, so it takes precedence when the two amount thresholds are equal.
    """
    dated_donors = donors.filter("dormancy_years IS NOT NULL")
    return _with_persona_columns(
        dated_donors.join(F.broadcast(thresholds), list(per))
        if per
        else with_scalar_columns(dated_donors, thresholds)
    )


def _with_persona_columns(donors_with_thresholds: DataFrame) -> DataFrame:
    tiered = donors_with_thresholds.selectExpr(
        "*",
        "CASE WHEN amount_total <= amount_q33 THEN 'low' WHEN amount_total >= amount_q67 THEN 'high'"
        " ELSE 'medium' END AS _tier",
        "dormancy_years < dormancy_median AS _active",
    )
    persona_cases = " ".join(
        f"WHEN _tier = '{p.tier}' AND _active = {p.active} THEN '{p.name}'"
        for p in PERSONAS
    )
    classified = tiered.selectExpr(
        *donors_with_thresholds.columns, f"CASE {persona_cases} END AS persona"
    )
    return classified.withColumn("persona_group", persona_attribute("group"))


def assign_personas(donors: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Add ``persona`` and ``persona_group`` using exact thresholds computed from ``donors``, in one lazy plan.

    Undated donors contribute to the thresholds but are dropped from the output. All input columns are evaluated,
    so pass only those needed. ``per`` is for low-cardinality grouping columns, such as year.
    """
    return classify(
        add_pushdown_barrier(donors), compute_thresholds(donors, per), per
    ).drop(*CUT_POINTS)


def assign_personas_by_group(donors: DataFrame, group_col: str) -> DataFrame:
    """Assign personas using per-group thresholds. Supports any number of groups of any size."""
    donors = materialize(donors)
    thresholds = materialize(
        thresholds_from_distribution(
            cumulative_distribution(
                donors, SEGMENTATION_MEASURES, [group_col], few_groups=False
            ),
            [group_col],
        )
    )
    dated_donors = donors.filter("dormancy_years IS NOT NULL")
    return _with_persona_columns(
        lookup_join(dated_donors, thresholds, group_col, spread_by="hash(account_id)")
    ).drop(*CUT_POINTS)


def assign_estimated_personas(
    donors: DataFrame, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Assign personas using approximate thresholds, keeping the threshold columns in the output."""
    donors = add_pushdown_barrier(donors)
    return classify(donors, estimate_thresholds(donors, accuracy))


def donor_measures(ledger: DataFrame, as_of_year: int, *extra_cols: str) -> DataFrame:
    """Return each donor's segmentation measures, plus ``extra_cols`` from the profile."""
    return value_donors(full_profile(ledger, as_of_year)).select(
        "account_id", *SEGMENTATION_MEASURES, *extra_cols
    )


def donor_personas(ledger: DataFrame, as_of_year: int, *extra_cols: str) -> DataFrame:
    """Compute each donor's persona from the ledger, keeping ``extra_cols`` from the profile."""
    return assign_personas(donor_measures(ledger, as_of_year, *extra_cols))


class RankedDonors:
    """Ranks materialized donors against their distribution, which is computed and materialized once.

    ``cut_points`` and ``n_personas`` (the number of donors assigned a persona) are collected during that write.
    """

    def __init__(self, donors: DataFrame):
        self._donors = donors
        distribution, metrics = materialize_with_totals(
            donor_distribution(donors),
            n_dated=F.expr("coalesce(max(if(metric = 'dormancy_years', n, NULL)), 0)"),
            **{name: quantile(*spec) for name, spec in CUT_POINTS.items()},
        )
        self.spread = coalesce_if_small(distribution)
        self.n_personas: int = metrics["n_dated"]
        self.cut_points: dict[str, Decimal | None] = {
            name: metrics[name] for name in CUT_POINTS
        }

    def personas(self) -> DataFrame:
        """Return dated donors with ``persona`` and ``persona_group`` added. No join is required."""
        return self._with_personas(self._donors)

    def values(self) -> DataFrame:
        """Return the full donor table: the ``personas`` output plus percentile ranks."""
        return self._with_personas(with_percentile_ranks(self._donors, self.spread))

    def _with_personas(self, donors: DataFrame) -> DataFrame:
        threshold_cols = {name: F.lit(value) for name, value in self.cut_points.items()}
        return _with_persona_columns(
            donors.filter("dormancy_years IS NOT NULL").withColumns(threshold_cols)
        ).drop(*CUT_POINTS)


def flag_control_sample(
    personas: DataFrame, fraction: float = 0.1, draw: str = "control"
) -> DataFrame:
    """Flag a pseudorandom ``fraction`` of donors as a control group. Change the ``draw`` seed for a different sample.

    Only the seed and account ID are hashed, so assignment is stable across reruns, new donors and persona changes.
    """
    n_buckets = 1_000_000
    bucket = F.pmod(F.xxhash64(F.lit(draw), "account_id"), n_buckets)
    return personas.select(
        "account_id", "persona", (bucket < fraction * n_buckets).alias("in_control")
    )


def refine_by_kmeans(personas: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Refine persona assignments with k-means on standardized log total, log gift count and dormancy."""
    feature_exprs = {
        "size": "log1p(CAST(amount_total AS DOUBLE))",
        "frequency": "log1p(non_zero_counts)",
        "dormancy": "CAST(dormancy_years AS DOUBLE)",
    }
    features = materialize(
        personas.selectExpr(
            "account_id",
            "persona",
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
        )
    )
    refined = refine_clusters(
        standardize(features, list(feature_exprs)),
        "persona",
        list(feature_exprs),
        max_iterations,
    )
    return refined.selectExpr(
        "account_id", "persona", "nearest AS refined_persona", "distance"
    )
