"""Absorbing Markov chains estimated from the transition counts of observed paths.

Matrices of any size are stored in sparse coordinate format, as ``i, j, value`` rows. Multiplication is tiled, and
states are assigned to tiles by hash, so they never need contiguous indices or to be collected to the driver.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from almoner.sources.scratch import materialize, materialize_with_totals

_CONVERGENCE_TOLERANCE = 1e-12
_SUCCESS_STATE = -1


def removal_effects(transitions: DataFrame, tile_size: int = 256) -> DataFrame:
    """Return ``state, visits, removal_effect``: the share of all successes that pass through each state.

    ``transitions`` has ``source, target, n, successes``. A null target ends ``n`` paths, of which ``successes`` succeed.

    With Q the transition matrix and N = I + Q + Q^2 + ..., a walk from state c visits c N[c, c] times on average
    and succeeds with probability N[c, success]. A chain estimated from counts visits c as often as the observed
    paths do, so visits / N[c, c] paths reach c at least once.
    """
    transitions = materialize(transitions)
    totals = F.sum("n").alias("visits"), F.sum("successes").alias("won")
    states = transitions.groupBy(F.col("source").alias("state")).agg(*totals)
    states = materialize(states.withColumn("i", F.monotonically_increasing_id()))
    n_states, total_successes = states.agg(F.count("*"), F.sum("won")).first()
    if not total_successes:
        return states.select(
            "state", "visits", F.lit(None).cast("double").alias("removal_effect")
        )
    transition_matrix = (
        transitions.join(states.withColumnRenamed("state", "source"), "source")
        .join(states.selectExpr("state AS target", "i AS j"), "target", "left")
        .selectExpr(
            "i",
            f"coalesce(j, {_SUCCESS_STATE}) AS j",
            "if(target IS NULL, successes, n) / visits AS value",
        )
    )
    success_shares = (
        _sum_matrix_powers(transition_matrix, tiles=ceil(n_states / tile_size))
        .groupBy("i")
        .agg(
            F.expr(
                f"sum(if(j = {_SUCCESS_STATE}, value, 0)) / (1 + sum(if(j = i, value, 0))) AS share"
            )
        )
    )
    effect = F.col("visits") * F.col("share") / total_successes
    return states.join(success_shares, "i").select(
        "state", "visits", effect.alias("removal_effect")
    )


def _sum_matrix_powers(matrix: DataFrame, tiles: int) -> DataFrame:
    """Compute Q + Q^2 + Q^3 + ... until the unabsorbed probability mass is within tolerance.

    Each iteration doubles the number of terms and is materialized.
    """
    series = matrix.selectExpr("i", "j", "value AS total", "value AS power")
    while True:
        series, residual = materialize_with_totals(series, walks=F.sum("power"))
        if residual["walks"] <= _CONVERGENCE_TOLERANCE:
            return series.selectExpr("i", "j", "total AS value")
        terms = _multiply_by_power(series, tiles).unionByName(
            series.withColumn("power", F.lit(0.0))
        )
        series = terms.groupBy("i", "j").agg(
            *(F.sum(name).alias(name) for name in ("total", "power"))
        )


def _multiply_by_power(series: DataFrame, tiles: int) -> DataFrame:
    """Multiply the ``total`` and ``power`` matrices by ``power``, returning partial sums for each pair of tiles."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def multiply_tiles(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = np.unique(left["i"])
        inner = np.union1d(left["j"], right["i"])
        columns = np.unique(right["j"])

        def to_dense(
            tile: pa.Table, value_col: str, row_ids: np.ndarray, column_ids: np.ndarray
        ) -> np.ndarray:
            values = np.zeros((len(row_ids), len(column_ids)))
            values[
                row_ids.searchsorted(tile["i"]), column_ids.searchsorted(tile["j"])
            ] = tile[value_col]
            return values

        factor = to_dense(right, "power", inner, columns)
        total, power = (
            to_dense(left, name, rows, inner) @ factor for name in ("total", "power")
        )
        nonzero = total.nonzero()
        return pa.table(
            {
                "i": rows[nonzero[0]],
                "j": columns[nonzero[1]],
                "total": total[nonzero],
                "power": power[nonzero],
            }
        )

    def group_by_tiles(*tile_indices: Column) -> GroupedData:
        tile_cols = dict(zip(("row_tile", "inner_tile", "column_tile"), tile_indices))
        return series.toDF(*series.columns).withColumns(tile_cols).groupBy(*tile_cols)

    i_tile, j_tile = (F.pmod(F.hash(index), F.lit(tiles)) for index in "ij")
    all_tiles = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    tile_pairs = group_by_tiles(i_tile, j_tile, all_tiles).cogroup(
        group_by_tiles(all_tiles, i_tile, j_tile)
    )
    return tile_pairs.applyInArrow(
        multiply_tiles, "i long, j long, total double, power double"
    )
