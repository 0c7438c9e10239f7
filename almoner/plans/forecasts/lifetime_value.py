"""Donor lifetime value, estimated with a recency migration model (Dwyer, 1989).

A donor's state is its giving pattern over recent years or, after a longer lapse, the number of dormant years.
The probability of giving in the following year is estimated per state from the ledger. Each outcome (gift or
no gift) determines the next state, so the probabilities can be projected over any horizon.

States are encoded as bitmasks: bit k is set if the donor gave k years before the reference year.
"""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.plans.churches.accounts import SEGMENTS, flag_churches, segment
from almoner.plans.gifts.ledger import received_gifts
from almoner.sources.scratch import materialize

_PATTERN_YEARS = 4
_MAX_DORMANCY_YEARS = 10
_PATTERN_MASK = (1 << _PATTERN_YEARS) - 1
_STATES = (
    *range(1, _PATTERN_MASK + 1),
    *(1 << years for years in range(_PATTERN_YEARS, _MAX_DORMANCY_YEARS + 1)),
)

# Exponential decay factor: every year-end is an observation, with this weight relative to the following one.
_DECAY = 0.7
# Smoothing pseudo-count: a segment's rate outweighs the overall rate once it has more observations than this.
_SEGMENT_PRIOR = 50


def lifetime_value(
    ledger: DataFrame,
    accounts: DataFrame,
    as_of_year: int,
    horizon_years: int = 25,
    discount_rate: float = 0.05,
) -> DataFrame:
    """Estimate each donor's probability of giving next year, discounted number of future giving years,
    average amount per giving year, and ``lifetime_value`` (the product of the last two).

    Uses only received gifts through the as-of year. Churches and other donors get separate probabilities.
    """
    histories = (
        received_gifts(ledger)
        .filter(F.col("year") <= as_of_year)
        .groupBy("account_id")
        .agg(
            F.collect_set(as_of_year - F.col("year")).alias("years_ago"),
            F.max("year").alias("last_gift_year"),
            F.sum("amount").alias("amount_to_date"),
        )
    )
    flagged = histories.join(flag_churches(accounts), "account_id", "left")
    donors = materialize(flagged.select(*histories.columns, segment()))

    probabilities = _estimate_giving_probabilities(donors)
    giving_years = {
        name: _expected_giving_years(p, horizon_years, discount_rate)
        for name, p in probabilities.items()
    }
    return donors.select(
        "account_id",
        "segment",
        "last_gift_year",
        "amount_to_date",
        _lookup_by_current_state(probabilities).alias("next_year_probability"),
        _lookup_by_current_state(giving_years).alias("expected_giving_years"),
        (F.col("amount_to_date").cast("double") / F.size("years_ago")).alias(
            "amount_per_giving_year"
        ),
    ).withColumn(
        "lifetime_value",
        F.col("expected_giving_years") * F.col("amount_per_giving_year"),
    )


def _donor_state(offset: Column) -> Column:
    """Encode the donor's state ``offset`` years before the as-of year, capping dormancy at ``_MAX_DORMANCY_YEARS``."""

    def set_year_bit(bits: Column, years_ago: Column) -> Column:
        bit = F.call_function(
            "shiftleft",
            F.lit(1),
            F.least(years_ago - offset, F.lit(_MAX_DORMANCY_YEARS)),
        )
        return F.when(years_ago >= offset, bits.bitwiseOR(bit)).otherwise(bits)

    def to_state(bits: Column) -> Column:
        return F.coalesce(
            F.nullifzero(bits.bitwiseAND(_PATTERN_MASK)), bits.bitwiseAND(-bits)
        )

    return F.aggregate("years_ago", F.lit(0), set_year_bit, to_state)


def _next_state(state: int, donated: bool) -> int:
    bits = state << 1 | donated
    return bits & _PATTERN_MASK or min(bits & -bits, _STATES[-1])


def _estimate_giving_probabilities(donors: DataFrame) -> dict[str, dict[int, float]]:
    """Estimate the next-year giving probability per segment and state. Collects at most 44 rows to the driver."""
    offset = F.col("back")
    year_ends = donors.withColumn(
        "back", F.explode(F.sequence(F.lit(0), F.array_max("years_ago")))
    ).filter(offset > 0)
    grouped = year_ends.withColumn("state", _donor_state(offset)).groupBy(
        "segment", "state"
    )
    weight = F.pow(F.lit(_DECAY), offset - 1)
    donated_next_year = F.array_contains("years_ago", offset - 1).cast("int")
    trials, successes = Counter(), Counter()
    for name, state, n_trials, n_successes in grouped.agg(
        F.sum(weight), F.sum(weight * donated_next_year)
    ).collect():
        for key in (state, (name, state)):
            trials[key] += n_trials
            successes[key] += n_successes

    def smoothed_rate(name: str, state: int) -> float:
        overall_rate = successes[state] / (trials[state] or 1)
        return (successes[name, state] + _SEGMENT_PRIOR * overall_rate) / (
            trials[name, state] + _SEGMENT_PRIOR
        )

    return {
        name: {state: smoothed_rate(name, state) for state in _STATES}
        for name in SEGMENTS
    }


def _expected_giving_years(
    probs: Mapping[int, float], horizon_years: int, discount_rate: float
) -> dict[int, float]:
    expected = dict.fromkeys(_STATES, 0.0)
    for _ in range(horizon_years):
        expected = {
            state: (
                p * (1 + expected[_next_state(state, True)])
                + (1 - p) * expected[_next_state(state, False)]
            )
            / (1 + discount_rate)
            for state, p in probs.items()
        }
    return expected


def _lookup_by_current_state(lookup: Mapping[str, Mapping[int, float]]) -> Column:
    state_maps = (
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
        for mapping in lookup.values()
    )
    return F.map_from_arrays(F.lit(list(lookup)), F.array(*state_maps))[
        F.col("segment")
    ][_donor_state(F.lit(0))]
