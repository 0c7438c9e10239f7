"""Cluster texts into coarse topics in Spark SQL, for corpora without a topic column.

Signed feature hashing maps a text's distinct words to a low-dimensional vector (Weinberger et al., ICML 2009). Its
projection onto the language's mean vector is removed so that texts do not simply cluster by language. Spherical
k-means then runs over all rows. Vectors are quantized to integers, so the topics do not depend on partitioning.
"""

from dataclasses import dataclass
from itertools import batched
from math import hypot, sumprod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.frames import let, sanitize_text
from almoner.operators.joins import lookup_join
from almoner.sources.scratch import materialize

_WORD_PATTERN = r"\p{L}{3,}"
# L2 norm of a unit vector in fixed-point representation.
_UNIT_SCALE = 1000
_CANDIDATES_PER_TOPIC = 32
# Up to this many dimensions, the dot product of two quantized unit vectors fits in 21 signed bits. A long holds three.
_MOST_DIMENSIONS, _LANE_BITS, _LANES = 2048, 21, 3


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model. ``languages`` maps each ``_language`` to its normalized mean vector, ``_usual``."""

    languages: DataFrame
    centroids: list[list[int]]

    def label(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the ``features`` in ``column`` with the nearest topic's name. Ties go to the first topic."""
        with_mean, residual = _remove_language_component(df, column, self.languages)
        topic_name = F.concat(
            F.lit("topic_"), _nearest_centroid(residual, self.centroids).cast("string")
        )
        return with_mean.withColumn(column, topic_name).select(*df.columns)


@dataclass(frozen=True)
class LearnedTopics:
    """Learn up to ``n_topics`` topics, named ``topic_0`` and so on, from the ``text`` and ``lang`` columns.

    A null ``lang`` is treated as a separate language. Texts that are null or have no word of at least three letters
    get the first topic. Texts are weighted equally and never truncated, duplicate rows count separately, and empty
    input produces a single-topic model.
    """

    n_topics: int = 8
    dimensions: int = 64
    updates: int = 3

    def __post_init__(self):
        if (
            self.n_topics < 1
            or not 1 <= self.dimensions <= _MOST_DIMENSIONS
            or self.updates < 0
        ):
            raise ValueError(
                f"n_topics must be at least 1, dimensions 1 to {_MOST_DIMENSIONS} and updates at least 0."
            )

    def features(self) -> Column:
        """Build the fixed-size feature struct used for fitting and labelling."""
        language = F.array(
            F.col("lang").cast("string")
        )  # Wrap in an array to make the join key null-safe.
        return F.struct(
            language.alias("language"),
            _normalize_vector(self._hashed_words()).alias("words"),
        )

    def fit(self, df: DataFrame, column: str) -> TopicModel:
        """Fit on materialized ``features`` in ``column``. Only seed candidates and per-topic sums are collected."""
        sums = _sum_vectors_by_key(
            df.select(
                F.col(column)["language"].alias("key"),
                F.col(column)["words"].alias("vector"),
            )
        )
        languages = materialize(
            sums.select(
                F.col("key").alias("_language"),
                _normalize_vector(F.col("sum")).alias("_usual"),
            )
        )
        with_mean, residual = _remove_language_component(
            df.select(column), column, languages
        )
        vectors = materialize(with_mean.select(residual.alias("vector"))).filter(
            "exists(vector, x -> x != 0)"
        )
        centroids = self._seeds(vectors)
        for _ in range(self.updates):
            totals = dict(
                _sum_vectors_by_key(
                    vectors.withColumn(
                        "key", _nearest_centroid(F.col("vector"), centroids)
                    )
                ).collect()
            )
            new_centroids = [
                _normalize_list(totals.get(topic, centroid))
                for topic, centroid in enumerate(centroids)
            ]
            if new_centroids == centroids:
                break
            centroids = new_centroids
        return TopicModel(languages, centroids)

    def _hashed_words(self) -> Column:
        """Build a signed feature-hashing vector from the text's distinct words.

        Each dimension has a positive and a negative bucket. Bucket ids (even) are sorted together with sentinels
        (odd), so the gap between consecutive sentinels gives a bucket's word count.
        """
        n_buckets = 2 * self.dimensions
        words = F.array_distinct(
            F.regexp_extract_all(F.lower(sanitize_text()), F.lit(_WORD_PATTERN), 0)
        )
        buckets = F.transform(words, lambda word: 2 * F.pmod(F.hash(word), n_buckets))
        ordered = F.sort_array(
            F.concat(buckets, F.sequence(F.lit(-1), F.lit(2 * n_buckets), F.lit(2)))
        )
        sentinel_positions = F.array_compact(
            F.transform(ordered, lambda value, i: F.when(value.bitwiseAND(1) == 1, i))
        )
        axes = F.sequence(F.lit(1), F.lit(n_buckets), F.lit(2))
        return let(
            sentinel_positions,
            lambda pos: F.transform(
                axes, lambda i: 2 * pos[i] - pos[i - 1] - pos[i + 1]
            ),
        )

    def _seeds(self, vectors: DataFrame) -> list[list[int]]:
        """Select initial centroids by farthest-first traversal of a deterministic, hash-based sample."""
        sample = vectors.orderBy(F.xxhash64("vector")).take(
            _CANDIDATES_PER_TOPIC * self.n_topics
        )
        candidates = list(dict.fromkeys(tuple(row.vector) for row in sample))
        seeds = []
        while candidates and len(seeds) < self.n_topics:
            seeds.append(
                min(
                    candidates,
                    key=lambda vec: max(
                        (sumprod(vec, seed) for seed in seeds), default=0
                    ),
                )
            )
            candidates.remove(seeds[-1])
        return list(map(list, seeds)) or [[0] * self.dimensions]


def _remove_language_component(
    df: DataFrame, column: str, languages: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the rows joined to their language's mean vector, and the normalized residual orthogonal to that mean."""
    words = F.col(column)["words"]
    language_mean = F.col("_usual")
    projection_scale = F.zeroifnull(
        F.try_divide(_dot(words, language_mean), _dot(language_mean, language_mean))
    )
    residual = let(
        projection_scale,
        lambda scale: F.zip_with(
            words, language_mean, lambda x, mean: x - scale * mean
        ),
    )
    with_mean = lookup_join(
        df.withColumn("_language", F.col(column)["language"]), languages, "_language"
    )
    return with_mean, _normalize_vector(F.coalesce(residual, words))


def _nearest_centroid(vector: Column, centroids: list[list[int]]) -> Column:
    """Return the nearest centroid's index. Centroids are bit-packed into longs to score three exactly in one pass."""
    shifts = range(0, _LANES * _LANE_BITS, _LANE_BITS)
    by_axis = (zip(*batch) for batch in batched(centroids, _LANES))
    packed = [
        [sum(x << shift for x, shift in zip(axis, shifts)) for axis in axes]
        for axes in by_axis
    ]
    # Bias each lane by half its range so a negative score does not borrow from the adjacent lane.
    bias = F.lit(sum(1 << (shift + _LANE_BITS - 1) for shift in shifts))

    def unpack_lanes(total: Column) -> Column:
        return F.array(
            *(
                F.shiftright(total, shift).bitwiseAND((1 << _LANE_BITS) - 1)
                for shift in shifts
            )
        )

    def score_batch(vec: Column, batch: Column) -> Column:
        return F.aggregate(
            F.zip_with(vec, batch, lambda x, y: x * y),
            bias,
            lambda acc, x: acc + x,
            unpack_lanes,
        )

    batches = F.from_json(F.lit(str(packed)), "array<array<long>>")
    scores = let(
        vector.cast("array<long>"),
        lambda vec: F.transform(batches, lambda batch: score_batch(vec, batch)),
    )
    return let(
        F.slice(F.flatten(scores), 1, len(centroids)),
        lambda arr: F.array_position(arr, F.array_max(arr)) - 1,
    )


def _sum_vectors_by_key(vectors: DataFrame) -> DataFrame:
    """Sum ``vector`` element-wise per ``key``, returning ``key, sum``. Uses map-side partial aggregation."""
    components = vectors.select("key", F.posexplode_outer("vector").alias("axis", "x"))
    totals = components.groupBy("key", "axis").agg(F.sum("x").alias("x"))
    return totals.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("axis", "x")))["x"].alias("sum")
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _normalize_vector(vector: Column) -> Column:
    """Scale a vector to an L2 norm of ``_UNIT_SCALE`` and round to integers. A zero vector stays zero."""

    def normalize(vec: Column) -> Column:
        factor = F.zeroifnull(F.try_divide(F.lit(_UNIT_SCALE), F.sqrt(_dot(vec, vec))))
        return let(
            factor,
            lambda scale: F.transform(vec, lambda x: F.rint(x * scale).cast("int")),
        )

    return let(vector, normalize)


def _normalize_list(vector: list[int]) -> list[int]:
    norm = hypot(*vector) or 1
    return [round(_UNIT_SCALE * x / norm) for x in vector]
