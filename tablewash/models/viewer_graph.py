"""Message passing on the bipartite viewer-movie graph, the inner loop of the rating models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    explode,
    pmod,
)

from tablewash.operators.spreading import task_count, task_rows
from tablewash.operators.windows import group_limit
from tablewash.session import fits_broadcast, setting
from tablewash.workspace import materialize, release

# Block size as a multiple of rows per task. Each additional block adds overhead to every pass.
_BLOCK_TASKS = 4

# Expected number of sampled pairs for a viewer at the hot key threshold.
_HOT_KEY_SAMPLES = 200

# Unless this is disabled, Spark shuffles a table that is partitioned by only one of the join keys.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class ViewerGraph:
    """Pairs of ``user_id`` and ``movie_id``, partitioned for iterative processing.

    The ``ordinary`` pairs are cached in ``blocks`` partitions, sorted by viewer and never
    reshuffled. ``routes`` maps each movie to the blocks that need it, so its values are sent once
    per block regardless of its viewer count. The ``prolific`` pairs belong to hot keys (viewers
    with too many pairs for one task), so they stay distributed and are aggregated separately.
    """

    ordinary: DataFrame
    blocks: int
    routes: DataFrame
    n_films: int
    prolific: DataFrame | None

    def with_viewer_sums(
        self, sum_exprs: Mapping[str, str], movies: DataFrame | None = None
    ) -> DataFrame:
        """Add per-viewer sums of SQL expressions to each pair, after joining ``movies`` if given."""
        window_exprs = (
            f"sum({expr}) OVER (PARTITION BY block, user_id) AS {name}"
            for name, expr in sum_exprs.items()
        )
        regular_pairs = self.ordinary if movies is None else self._with_films(movies)
        summed = regular_pairs.selectExpr("*", *window_exprs).drop("block")
        if self.prolific is None:
            return summed
        hot_pairs = (
            self.prolific if movies is None else self.prolific.join(movies, "movie_id")
        )
        totals = materialize(_sums_by(hot_pairs, ["user_id"], sum_exprs))
        return summed.unionByName(hot_pairs.join(totals, "user_id"))

    def viewer_sums(self, sum_exprs: Mapping[str, str], movies: DataFrame) -> DataFrame:
        """Join the pairs to ``movies`` and sum SQL expressions, returning one row per viewer."""
        summed = _sums_by(
            self._with_films(movies), ["block", "user_id"], sum_exprs
        ).drop("block")
        if self.prolific is None:
            return summed
        hot_pairs = self.prolific.join(movies, "movie_id")
        return summed.unionByName(_sums_by(hot_pairs, ["user_id"], sum_exprs))

    def _with_films(self, movies: DataFrame) -> DataFrame:
        if fits_broadcast(movies.sparkSession, 8 * len(movies.columns) * self.n_films):
            return self.ordinary.join(broadcast(movies), "movie_id")
        routed = self.routes.join(movies, "movie_id").withColumn(
            "block", explode("blocks")
        )
        routed = routed.drop("blocks").repartitionById(self.blocks, "block")
        return self.ordinary.join(routed.hint("shuffle_hash"), ["block", "movie_id"])


@contextmanager
def viewer_graph(pairs: DataFrame) -> Iterator[ViewerGraph]:
    """Cache materialized pairs as a ``ViewerGraph``. Partitions are reread after executor loss."""
    spark = pairs.sparkSession
    # Hot keys can be detected from a sample, since both code paths produce the same sums.
    fraction = min(1.0, _HOT_KEY_SAMPLES / group_limit(spark))
    sample_counts = pairs.sample(fraction, seed=0).groupBy("user_id").count()
    hot_keys = materialize(
        sample_counts.filter(col("count") > fraction * group_limit(spark))
    )
    regular_pairs, hot_pairs = pairs, None
    if not hot_keys.isEmpty():
        regular_pairs = pairs.join(hot_keys, "user_id", "left_anti")
        hot_pairs = pairs.join(hot_keys, "user_id", "left_semi")

    n_pairs, n_movies = pairs.agg(count("*"), approx_count_distinct("movie_id")).first()
    n_blocks = task_count(spark, n_pairs, _BLOCK_TASKS * task_rows(spark))
    regular_pairs = regular_pairs.withColumn("block", pmod(F.hash("user_id"), n_blocks))
    regular_pairs = regular_pairs.repartitionById(
        n_blocks, "block"
    ).sortWithinPartitions("block", "user_id")
    with ExitStack() as cleanup:
        cleanup.callback(regular_pairs.unpersist)
        # The planner only uses the cached partitioning and sort order once the cache is populated.
        regular_pairs.persist().count()
        movie_blocks = (
            regular_pairs.select("block", "movie_id")
            .distinct()
            .repartition(n_blocks, "movie_id")
        )
        routes = materialize(
            movie_blocks.groupBy("movie_id").agg(
                F.expr("sort_array(collect_list(block)) AS blocks")
            )
        )
        cleanup.callback(release, routes)
        with setting(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
            yield ViewerGraph(regular_pairs, n_blocks, routes, n_movies, hot_pairs)


def _sums_by(
    pairs: DataFrame, keys: list[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    return pairs.groupBy(*keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
