"""Fit a separate k-means model per group, for any number and size of groups.

Uses the same algorithm as `kmeans`, but stores the centres in a DataFrame with one row per group and
restart, their coordinates flattened into an array. Each pass joins it to the points and aggregates,
so a skewed group is spread across all tasks and no centres are collected to the driver.
"""

from functools import reduce

from pyspark.sql import DataFrame

from tillscope.functions.sql import array, double, named
from tillscope.operators.clustering.kmeans import KMeansSettings
from tillscope.operators.clustering.model import NEAREST_POSITION_EXPR
from tillscope.operators.clustering.seeding import candidate_count
from tillscope.runtime.scratch import cached, materialize, materialize_with_cleanup
from tillscope.runtime.skew import attach, ensure_min_partitions
from tillscope.schemas import SCALED_METRICS

_NUM_FEATURES = len(SCALED_METRICS)
_RESTART_KEYS = ["group", "start"]


def fit_per_group(points: DataFrame, k: int, settings: KMeansSettings) -> DataFrame:
    """Fit k-means and return the centre, `size` and `inertia` per `group` and `Cluster`.

    A group with fewer than k distinct points gets one cluster per point.
    """

    def fit_clusters() -> DataFrame:
        with cached(ensure_min_partitions(points)) as cached_points:
            fits = _run_lloyd_iterations(
                cached_points,
                _initialize_centres(cached_points, k, settings),
                k,
                settings,
            )
        best_fits = fits.groupBy("group").agg(
            *named(clusters="min_by(clusters, struct(-size(clusters), inertia, start))")
        )
        return best_fits.selectExpr(
            "group", "posexplode(clusters) AS (Cluster, found)"
        ).selectExpr(
            "group",
            "Cluster",
            *(
                f"found.centre[{axis}] AS {name}"
                for axis, name in enumerate(SCALED_METRICS)
            ),
            "bigint(found.size) AS size",
            "found.inertia",
        )

    return materialize_with_cleanup(points.sparkSession, fit_clusters, "clusters")


def _initialize_centres(
    points: DataFrame, k: int, settings: KMeansSettings
) -> DataFrame:
    """Run greedy k-means++: each restart samples candidates for its next centre and keeps the lowest-inertia one."""
    restarts_expr = f"explode(sequence(1, {settings.starts})) AS start"
    empty_seeds = (
        points.select("group")
        .distinct()
        .selectExpr("group", restarts_expr, "CAST(array() AS ARRAY<DOUBLE>) AS centres")
    )
    seeds = _sample_candidate_centres(
        points, materialize(empty_seeds, "seeds"), 0, 1, settings.seed
    ).drop("option")
    for step in range(1, k):
        candidates = _sample_candidate_centres(
            points, seeds, step, candidate_count(k), settings.seed
        )
        best_candidates = (
            _add_centre_distances(points, candidates, step + 1)
            .groupBy(*_RESTART_KEYS, "option")
            .agg(*named(inertia="sum(weight * array_min(distances))"))
            .join(candidates, [*_RESTART_KEYS, "option"])
            .groupBy(*_RESTART_KEYS)
            .agg(*named(centres="min_by(centres, struct(inertia, option))"))
        )
        seeds = materialize(best_candidates, "seeds")
    return seeds


def _sample_candidate_centres(
    points: DataFrame, seeds: DataFrame, step: int, num_candidates: int, seed: int
) -> DataFrame:
    """Return each restart's `centres` extended by each sampled candidate, or unchanged if no points remain.

    Each weighted draw picks the point with the smallest exponential sampling key. One pass finds the
    minimum keys and a second finds the matching points. Carrying the coordinates through a single
    aggregate would make Spark sort every point for every restart.
    """

    def sampling_key_expr(draw: int) -> str:
        uniform = f"(shiftrightunsigned(xxhash64(ticket, {seed}, start, {step}, {draw}), 12) + 0.5D) / {2**52}"
        return f"try_divide(-ln({uniform}), {'weight * array_min(distances)' if step else 'weight'})"

    sampling_keys = [sampling_key_expr(draw) for draw in range(num_candidates)]
    min_keys = _add_centre_distances(points, seeds, step).groupBy(*_RESTART_KEYS)
    min_keys = min_keys.agg(
        *named(earliest=array(f"min({key})" for key in sampling_keys))
    )
    sampled_points = (
        _add_centre_distances(
            points, materialize(seeds.join(min_keys, _RESTART_KEYS), "races"), step
        )
        .filter(
            " OR ".join(
                f"{key} <= earliest[{draw}]" for draw, key in enumerate(sampling_keys)
            )
        )
        .groupBy(*_RESTART_KEYS)
        .agg(
            *named(
                drawn=array(
                    f"min_by({array(SCALED_METRICS)}, {key})" for key in sampling_keys
                )
            )
        )
    )
    extended_centres_expr = (
        "coalesce(transform(drawn, point -> concat(centres, point)), array(centres))"
    )
    candidates = seeds.join(sampled_points, _RESTART_KEYS, "left")
    candidates = candidates.selectExpr(
        *_RESTART_KEYS,
        f"posexplode(array_distinct({extended_centres_expr})) AS (option, centres)",
    )
    return materialize(candidates, "options")


def _run_lloyd_iterations(
    points: DataFrame, active_models: DataFrame, k: int, settings: KMeansSettings
) -> DataFrame:
    """Iterate each restart until convergence or `max_iterations`. Empty clusters are dropped, not reseeded."""
    finished_models = []
    for iteration in range(1, settings.max_iterations + 1):
        step_result = materialize(
            _run_lloyd_step(points, active_models, k), "lloyd-step"
        )
        is_final = (
            "true"
            if iteration == settings.max_iterations
            else f"gain <= {double(settings.tolerance)} * inertia"
        )
        finished_models.append(step_result.filter(is_final))
        active_models = step_result.filter(f"NOT {is_final}").select(
            "group", "start", "centres"
        )
        if active_models.isEmpty():
            break
    return reduce(DataFrame.union, finished_models)


def _run_lloyd_step(points: DataFrame, models: DataFrame, k: int) -> DataFrame:
    """Return each restart's current `clusters` and `inertia`, updated `centres`, and inertia reduction (`gain`)."""
    assigned_centre = {
        f"own_{axis}": f"centres[{_NUM_FEATURES} * position + {axis}]"
        for axis in range(_NUM_FEATURES)
    }
    shift_expr = array(
        f"sum(weight * ({name} - {centre})) / sum(weight)"
        for name, centre in zip(SCALED_METRICS, assigned_centre)
    )
    cluster_stats = (
        _add_centre_distances(points, models, k)
        .selectExpr("*", f"{NEAREST_POSITION_EXPR} AS position")
        .select("*", *named(**assigned_centre))
        .groupBy("group", "start", "position", *assigned_centre)
        .agg(
            *named(
                centre=array(assigned_centre),
                size="sum(weight)",
                inertia="sum(weight * array_min(distances))",
                shift=shift_expr,
            )
        )
    )
    restart_stats = cluster_stats.groupBy("group", "start").agg(
        *named(
            clusters="sort_array(collect_list(struct(position, centre, size, inertia, shift)))",
            inertia="sum(inertia)",
            gain="sum(size * aggregate(shift, 0D, (total, step) -> total + step * step))",
        )
    )
    updated_centres_expr = "flatten(transform(clusters, found -> zip_with(found.centre, found.shift, (place, step) -> place + step)))"
    return restart_stats.selectExpr("*", f"{updated_centres_expr} AS centres")


def _add_centre_distances(points: DataFrame, models: DataFrame, k: int) -> DataFrame:
    """Join points to their group's models and add squared `distances` to up to k centres (null if absent)."""

    def squared_distance_expr(centre_index: int) -> str:
        indexed_features = enumerate(SCALED_METRICS, _NUM_FEATURES * centre_index)
        return " + ".join(
            f"pow({name} - get(centres, {index}), 2D)"
            for index, name in indexed_features
        )

    distances_expr = array(map(squared_distance_expr, range(k)))
    return (
        attach(points, models, ["group"])
        .filter("start IS NOT NULL")
        .selectExpr("*", f"{distances_expr} AS distances")
    )
