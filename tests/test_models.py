"""Test models against brute-force references, synthetic ground truth or held-out data."""

import functools
import itertools
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from meterloom.models import forecasts, neighbours
from meterloom.models.daily_patterns import fixed_effects_usage
from meterloom.models.end_uses import disaggregate_end_uses
from meterloom.models.inspection import inspection_ranking
from meterloom.models.level_shifts import level_segments
from meterloom.models.neighbours import nearest_meters
from meterloom.models.shapes import ShapeClusters, ShapeComponents, day_shapes
from meterloom.operators.readings import METER_DAY, daily_totals
from meterloom.plans import models
from meterloom.plans.sql import with_shared_ctes
from tests.support import (
    to_decimal,
    make_df,
    make_readings_df,
    collect_sorted_rows,
    run_sql,
)

DAYS = [date(2012, 1, 1) + timedelta(offset) for offset in range(42)]
TEMPERATURES = dict(
    zip(DAYS, np.random.default_rng(1).uniform(35, 85, len(DAYS)).round(1))
)


def make_temperatures_df(spark, meters):
    rows = [
        (meter, day, to_decimal(degrees, 3))
        for meter in meters
        for day, degrees in TEMPERATURES.items()
    ]
    return make_df(
        spark, "meter_id string, period_date date, avg_temp decimal(7,3)", rows
    )


def read_complete_curves(data_dir: str) -> pd.DataFrame:
    query = """SELECT meter_id, usage_date, list(kwh::DOUBLE ORDER BY daypart) AS curve FROM current_readings
                GROUP BY ALL HAVING count(*) = 96 ORDER BY ALL"""
    return run_sql(with_shared_ctes(query), data_dir).to_pandas()


def load_normalized_curves(result, data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    days = read_complete_curves(data_dir)
    days = days[days["curve"].map(np.any)].merge(
        result.toPandas(), how="outer", validate="one_to_one"
    )
    assert not days.isna().any(axis=None)
    curves = np.stack(days["curve"])
    return days, curves / np.abs(curves).sum(axis=1, keepdims=True)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(other_points - point, axis=1) for point in points])


@pytest.mark.parametrize(
    "query",
    [
        models.robust_weather_fit,
        models.like_for_like_usage,
        models.usage_level_shifts,
        models.load_shape_clusters,
        models.load_shape_components,
        models.similar_meters,
        models.daily_usage_forecast,
        models.interval_load_forecast,
        models.irregular_meter_scores,
        models.end_use_split,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_robust_fit_matches_brute_force_minimum_mae(spark, tables):
    days = run_sql(
        with_shared_ctes(
            "SELECT *, greatest(0, 65 - avg_temp) AS cold FROM weather_days"
        ),
        tables,
    )
    fits = {
        row.meter_id: row for row in models.robust_weather_fit(spark, tables).collect()
    }
    for meter, meter_days in days.to_pandas().groupby("meter_id"):
        x, y = meter_days["cold"].to_numpy(), meter_days["total"].to_numpy()
        assert (meter in fits) == (len(x) >= 14 and len(set(x)) > 1)
        if fit := fits.get(meter):
            pairs = [
                (i, j)
                for i, j in itertools.combinations(range(len(x)), 2)
                if x[i] != x[j]
            ]
            min_mae = min(
                np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).mean()
                for i, j in pairs
            )
            actual_mae = np.abs(y - fit.base_kwh - fit.heating_slope * x).mean()
            assert [fit.mae_kwh, actual_mae] == pytest.approx(
                [min_mae, min_mae], abs=1e-7
            )


def assert_least_squares_effects(result: pd.DataFrame) -> None:
    design = pd.get_dummies(result[METER_DAY]).to_numpy(float)
    effects = np.linalg.lstsq(design, np.log(result["usage_kwh"]))[0]
    np.testing.assert_allclose(
        result["expected_kwh"], np.exp(design @ effects), rtol=1e-7
    )


def test_fixed_effects_match_least_squares(spark, tables):
    result = models.like_for_like_usage(spark, tables).toPandas()
    assert (
        len(result)
        == run_sql(
            with_shared_ctes("SELECT 1 FROM complete_days WHERE total > 0"), tables
        ).num_rows
    )
    assert_least_squares_effects(result)


def test_fixed_effects_handle_chained_and_disconnected_dates(spark):
    offsets = {
        "a": (0, 1),
        "b": (1, 2),
        "c": (2, 3),
        "d": (0, 3),
        "e": (10, 11),
        "f": (10, 11),
        "alone": (20,),
    }
    rng = np.random.default_rng(2)
    curves = {
        (meter, DAYS[day]): [rng.uniform(0.1, 3)] * 96
        for meter in offsets
        for day in offsets[meter]
    }
    daily_df = daily_totals(make_readings_df(spark, curves))
    assert_least_squares_effects(fixed_effects_usage(daily_df).toPandas())


def test_fixed_effects_handle_dates_years_apart(spark):
    rng = np.random.default_rng(3)
    offsets = {
        "long": range(600),
        "late": range(400, 700),
        "stray": (0, 300, 699, 20_000),
    }
    days = [
        (meter, DAYS[0] + timedelta(day)) for meter in offsets for day in offsets[meter]
    ]
    daily_df = daily_totals(
        make_readings_df(spark, {day: [rng.uniform(0.1, 3)] * 96 for day in days})
    )
    assert_least_squares_effects(fixed_effects_usage(daily_df).toPandas())


def test_principal_components_match_svd(spark, tables):
    days, shapes = load_normalized_curves(
        models.load_shape_components(spark, tables), tables
    )
    centred = shapes - shapes.mean(axis=0)
    components = np.linalg.svd(centred, full_matrices=False).Vh[:3]
    components *= np.sign([row[np.abs(row).argmax()] for row in components])[:, None]
    scores = centred @ components.T
    residuals = np.linalg.norm(centred - scores @ components, axis=1)
    np.testing.assert_allclose(
        days[["score_1", "score_2", "score_3"]], scores, atol=1e-8
    )
    np.testing.assert_allclose(days["residual"], residuals, atol=1e-8)


def test_clusters_converge_and_report_exact_centroid_distances(spark, tables):
    days, shapes = load_normalized_curves(
        models.load_shape_clusters(spark, tables), tables
    )
    labels = days["cluster_id"].to_numpy()
    assert set(labels) == set(range(6))
    distances = pairwise_distances(
        shapes, pd.DataFrame(shapes).groupby(labels).mean().to_numpy()
    )
    np.testing.assert_allclose(
        days["distance"], distances[np.arange(len(days)), labels], atol=1e-10
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert np.square(days["distance"]).sum() <= 1.3 * min(
        reference_k_means_error(shapes, seed) for seed in range(40)
    )


def reference_k_means_error(points: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centres = points[[seed % len(points)]]
    while len(centres) < 6:
        weights = np.square(pairwise_distances(centres, points)).min(axis=0)
        centres = np.vstack([centres, rng.choice(points, p=weights / weights.sum())])
    for _ in range(30):
        centres = (
            pd.DataFrame(points)
            .groupby(pairwise_distances(centres, points).argmin(axis=0))
            .mean()
            .to_numpy()
        )
    return np.square(pairwise_distances(centres, points)).min(axis=0).sum()


def test_clustering_recovers_small_clusters_regardless_of_partitioning(spark, tmp_path):
    true_labels = np.repeat(np.arange(6), [4000, 1500, 200, 20, 3, 2])
    points = np.eye(96)[true_labels * 10] + np.random.default_rng(4).normal(
        0, 0.002, (len(true_labels), 96)
    )
    days = pd.DataFrame((f"m{i:04d}", DAYS[0], point) for i, point in enumerate(points))
    shapes_df = spark.createDataFrame(
        days, "meter_id string, usage_date date, shape array<double>"
    )
    model = ShapeClusters.fit(shapes_df)
    repartitioned_model = ShapeClusters.fit(shapes_df.repartition(5))
    np.testing.assert_allclose(model.means, repartitioned_model.means, atol=1e-12)
    labels = [
        cluster
        for _, cluster in collect_sorted_rows(
            model.assign(shapes_df), "meter_id", "cluster_id"
        )
    ]
    assert len(set(zip(true_labels, labels))) == len(set(labels)) == 6
    model.save(spark, f"{tmp_path}/model")
    assert (
        ShapeClusters.load(spark, f"{tmp_path}/model").means.tolist()
        == model.means.tolist()
    )


def test_components_round_trip_through_save_and_load(spark, tmp_path):
    shapes = np.random.default_rng(7).random((12, 96))
    ShapeComponents(shapes[0], shapes[1:]).save(spark, f"{tmp_path}/model")
    loaded = ShapeComponents.load(spark, f"{tmp_path}/model")
    assert np.array_equal(np.vstack([loaded.mean, loaded.components]), shapes)


def test_fewer_shapes_than_clusters_fit_exactly(spark):
    curves = [[1] * 96, [2] * 96, [0] * 96, [1, -1] * 48, [1] * 95]
    shapes = day_shapes(
        make_readings_df(spark, {("m", day): curve for day, curve in zip(DAYS, curves)})
    )
    labels, distances = zip(
        *collect_sorted_rows(
            ShapeClusters.fit(shapes).assign(shapes), "cluster_id", "distance"
        )
    )
    assert len(set(labels)) == 2 and distances == pytest.approx([0, 0, 0])


def check_and_compute_recall(result, curves: pd.Series) -> float:
    """Validate neighbour ranks and distances, and return recall@5 against an exact nearest-neighbour search."""
    distance_matrix = pd.DataFrame(
        pairwise_distances(np.stack(curves), np.stack(curves)),
        curves.index,
        curves.index,
    )
    actual = result.toPandas().sort_values(["distance", "neighbour_id"])
    hits = []
    assert set(actual["meter_id"]) == set(curves.index)
    for meter, rows in actual.groupby("meter_id"):
        distances = distance_matrix[meter].drop(meter)
        assert (
            list(rows["place"]) == [1, 2, 3, 4, 5][: len(distances)]
            and rows["neighbour_id"].is_unique
        )
        np.testing.assert_allclose(
            rows["distance"], distances[rows["neighbour_id"]], atol=1e-8
        )
        hits += list(rows["distance"] <= distances.nsmallest(5).max() + 1e-8)
    return np.mean(hits)


def test_similar_meters_match_exact_nearest_neighbours(spark, tables):
    curves_by_meter = read_complete_curves(tables).groupby("meter_id")["curve"]
    mean_curves = curves_by_meter.apply(
        lambda meter_curves: np.stack(meter_curves).mean(axis=0)
    )
    assert (
        check_and_compute_recall(models.similar_meters(spark, tables), mean_curves) == 1
    )


def make_curves(spark, points: np.ndarray) -> tuple:
    curves = pd.Series(list(points), [f"m{i}" for i in range(len(points))])
    return (
        spark.createDataFrame(
            curves.reset_index(), "meter_id string, curve array<double>"
        ),
        curves,
    )


@pytest.mark.parametrize("meters, least_share", [(3, 1), (900, 0.95)])
def test_neighbour_recall_with_many_identical_curves(
    spark, monkeypatch, meters, least_share
):
    monkeypatch.setattr(neighbours, "_CELL_METERS", 200)
    monkeypatch.setattr(neighbours, "_GUIDE_METERS", 32)
    points = np.random.default_rng(5).lognormal(size=(meters, 3)).repeat(32, axis=1)
    points[::3] = 0
    curves_df, curves = make_curves(spark, points)
    assert check_and_compute_recall(nearest_meters(curves_df), curves) >= least_share


def test_neighbour_comparisons_scale_near_linearly(spark):
    rng = np.random.default_rng(8)
    comparison_counts = []
    profiles = rng.lognormal(size=(100, 6)).repeat(16, axis=1)
    for num_meters in (2000, 8000):
        curves_df, curves = make_curves(
            spark,
            rng.choice(profiles, num_meters) * rng.normal(1, 0.05, (num_meters, 96)),
        )
        comparisons = spark.sparkContext.accumulator(0)
        distances = (
            nearest_meters(curves_df, comparisons=comparisons)
            .toPandas()
            .set_index("meter_id")["distance"]
        )
        radii = np.sort(pairwise_distances(np.stack(curves[:200]), np.stack(curves)))[
            :, 5
        ]
        assert (
            np.mean(
                [
                    distances[meter] <= radius + 1e-8
                    for meter, radius in zip(curves.index, radii)
                ]
            )
            >= 0.9
        )
        comparison_counts.append(comparisons.value)
    assert comparison_counts[1] <= 5 * comparison_counts[0]


def test_level_segments_detect_shift_and_ignore_outlier(spark):
    totals = [10, 11] * 4 + [90] + [10, 11] * 2 + [30, 31] * 4
    daily = daily_totals(
        make_readings_df(
            spark, {("m", day): [kwh] + [0] * 95 for day, kwh in zip(DAYS[::2], totals)}
        )
    )
    segments = collect_sorted_rows(level_segments(daily), "segment_start", "level_kwh")
    assert segments == [(DAYS[0], 11)] * 13 + [(DAYS[26], 30.5)] * 8


def test_level_segments_minimize_penalized_cost(spark, tables):
    result = (
        models.usage_level_shifts(spark, tables).toPandas().sort_values("usage_date")
    )
    eligible_days_sql = "SELECT 1 FROM complete_days QUALIFY count(*) OVER (PARTITION BY meter_id) >= 14"
    assert len(result) == run_sql(with_shared_ctes(eligible_days_sql), tables).num_rows
    for _, days in result.groupby("meter_id"):
        usage, segments = days["usage_kwh"].to_numpy(), days.groupby("segment_start")
        penalty = 5 * np.median(np.abs(np.diff(usage)))

        @functools.cache
        def min_cost(start: int) -> float:
            candidates = (usage[start:end] for end in range(start + 7, len(usage) + 1))
            costs = (
                np.abs(seg - np.median(seg)).sum() + min_cost(start + len(seg))
                for seg in candidates
            )
            return (
                penalty + min(costs, default=np.inf) if start < len(usage) else -penalty
            )

        assert (
            segments.size().min() >= 7
            and (segments["usage_date"].transform("min") == days["segment_start"]).all()
        )
        cost = np.abs(usage - days["level_kwh"]).sum() + penalty * (len(segments) - 1)
        assert cost == pytest.approx(min_cost(0), abs=1e-6)


@pytest.mark.parametrize(
    "query, rows_per_meter, most_error",
    [
        (models.daily_usage_forecast, 14, 0.6),
        (models.interval_load_forecast, 7 * 96, 0.85),
    ],
)
def test_forecasts_beat_mean_baseline_on_held_out_days(
    spark, sample_tables, query, rows_per_meter, most_error
):
    forecast = query(spark, sample_tables).toPandas()
    days = read_complete_curves(sample_tables)
    history = days[days["usage_date"] < date(2012, 3, 1)].groupby("meter_id")["curve"]
    means = {
        meter: np.stack(curves).mean() for meter, curves in history if len(curves) >= 14
    }
    naive = forecast.groupby("meter_id")["naive_kwh"]
    assert set(naive.size()) == {rows_per_meter}
    assert (
        naive.mean() / (1 if "daypart" in forecast else 96)
    ).to_dict() == pytest.approx(means)
    assert np.isfinite(forecast["predicted_kwh"]).all()
    errors = (
        forecast[["predicted_kwh", "naive_kwh"]]
        .sub(forecast["actual_kwh"], axis=0)
        .abs()
        .mean()
    )
    assert errors["predicted_kwh"] <= most_error * errors["naive_kwh"]


def daily_forecast_from_readings(readings, *args):
    return forecasts.daily_forecast(daily_totals(readings), *args)


@pytest.mark.parametrize(
    "forecast, dayparts",
    [(forecasts.interval_forecast, 1), (daily_forecast_from_readings, 96)],
)
def test_forecasts_handle_missing_weather_and_do_not_leak_future_data(
    spark, forecast, dayparts
):
    levels = {"idle": 0, "steady": 2, "exporting": -1}
    as_of = DAYS[14]
    curves = {
        (meter, day): [kwh] * 96 for meter, kwh in levels.items() for day in DAYS[:14]
    }
    curves |= {(meter, day): [50] * 96 for meter in levels for day in DAYS[14:20]}
    curves |= {("too new", day): [1] * 96 for day in DAYS[1:20]}
    result = forecast(
        make_readings_df(spark, curves), make_temperatures_df(spark, []), as_of
    ).toPandas()
    assert set(result["meter_id"]) == set(levels)
    np.testing.assert_allclose(
        result["predicted_kwh"], result["meter_id"].map(levels) * dayparts, atol=1e-5
    )


def test_end_uses_recover_synthetic_loads_and_sum_to_total(spark):
    morning, afternoon, evening = (
        np.isin(np.arange(96), range(start, start + 16)) for start in (20, 50, 72)
    )
    heating = {
        day: 0.05 * max(0, 60 - degrees) * morning
        for day, degrees in TEMPERATURES.items()
    }
    cooling = {
        day: 0.08 * max(0, degrees - 60) * afternoon
        for day, degrees in TEMPERATURES.items()
    }
    curves = {
        ("home", day): 0.1 + heating[day] + cooling[day] + 0.3 * evening for day in DAYS
    }
    curves["new", DAYS[0]] = [0.2, None, -0.5]
    result = disaggregate_end_uses(
        make_readings_df(spark, curves), make_temperatures_df(spark, ["home"])
    ).toPandas()
    result = result.sort_values([*METER_DAY, "daypart"]).set_index("meter_id")
    end_use_cols = ["always_on_kwh", "heating_kwh", "cooling_kwh", "other_kwh"]
    expected = [
        np.column_stack([np.full(96, 0.1), heating[day], cooling[day], 0.3 * evening])
        for day in DAYS
    ]
    np.testing.assert_allclose(
        result.loc["home", end_use_cols], np.vstack(expected), atol=0.03
    )
    np.testing.assert_allclose(
        result.loc["new", end_use_cols], [[0.2, 0, 0, 0], [0, 0, 0, -0.5]]
    )
    np.testing.assert_allclose(result[end_use_cols].sum(axis=1), result["kwh"])


def test_injected_faults_rank_first_for_inspection(spark):
    rng = np.random.default_rng(6)
    meters = ["bypassed", "stuck", "reversed", *(f"sound {i}" for i in range(25))]
    curves = {
        (meter, day): (0.5 + 0.02 * max(0, 60 - degrees)) * rng.uniform(0.8, 1.2, 96)
        for meter in meters
        for day, degrees in TEMPERATURES.items()
    }
    for day in DAYS[25:]:
        curves["bypassed", day] *= 0.4
        curves["stuck", day] = [0.6] * 96
    curves["reversed", DAYS[5]] *= -1
    ranking = inspection_ranking(
        make_readings_df(spark, curves), make_temperatures_df(spark, meters)
    )
    assert collect_sorted_rows(
        ranking.where("inspection_rank <= 3"), "meter_id", "main_sign"
    ) == [
        ("bypassed", "level_drop"),
        ("reversed", "night_export_share"),
        ("stuck", "stuck_share"),
    ]


def test_inactive_and_sparse_meters_outrank_short_histories_and_gaps_reset_stuck_runs(
    spark,
):
    rng = np.random.default_rng(9)
    histories = {f"sound {i}": DAYS for i in range(20)}
    histories |= {
        "dead": DAYS[:10],
        "sparse": DAYS[1::4],
        "new": DAYS[-2:],
        "brief": DAYS[:2],
    }
    histories |= {
        "away": DAYS[:20] + DAYS[21:],
        "stray date": [*DAYS, date(2099, 1, 1)],
    }
    curves = {
        (meter, day): rng.uniform(0.8, 1.2, 96)
        for meter, days in histories.items()
        for day in days
    }
    curves["away", DAYS[19]][-5:] = curves["away", DAYS[21]][:5] = 1
    ranking = inspection_ranking(
        make_readings_df(spark, curves), make_temperatures_df(spark, histories)
    ).toPandas()
    ranking = ranking.sort_values("inspection_rank").set_index("meter_id")
    assert ranking["main_sign"][:2].to_dict() == {
        "dead": "silent_share",
        "sparse": "missing_share",
    }
    assert not ranking["stuck_share"].any() and ranking["score"]["new"] == 0
    assert set(ranking.query("silent_share > 0").index) == {"dead", "brief"}
