"""Test the physical plan properties that determine whether queries scale."""

import re
from datetime import date

import pytest

from meterloom.functions.clock import dates_between
from meterloom.jobs import searching
from meterloom.operators.screening import delivery_verdicts
from meterloom.operators.search import Search, search_readings
from meterloom.plans import baselines, consumption, models, quality, search, summaries
from meterloom.plans.inputs import Inputs
from tests.support import make_df, get_query_plan, make_readings_df, collect_sorted_rows


def test_day_filter_is_pushed_down_to_raw_scan(spark, sample_tables):
    plan = get_query_plan(search.search_day(spark, sample_tables))
    assert all(
        f"StringContains(usage_date,{fragment})" in plan
        for fragment in ("1/", "12/20", "/2012")
    )


def test_large_date_filter_is_pushed_down(spark, sample_tables):
    records_df = Inputs(spark, sample_tables).records(
        dates_between(date(2011, 1, 1), date(2012, 1, 31))
    )
    assert (
        "Or(StringContains(usage_date,/2011),StringContains(usage_date,/2012))"
        in get_query_plan(records_df)
    )


@pytest.mark.parametrize("query", [search.meter_search, summaries.lookback_by_request])
def test_request_semi_join_precedes_deduplication(spark, sample_tables, query):
    plan = get_query_plan(query(spark, sample_tables))
    assert plan.index("Join type: LeftSemi") < plan.index("partial_max_by")


def test_weather_date_range_is_pushed_down(spark, sample_tables):
    plan = get_query_plan(summaries.weather_window(spark, sample_tables))
    assert "GreaterThanOrEqual(date_string,2012/01/01)" in plan


def test_stored_table_search_prunes_partitions_and_row_groups(spark, store):
    day = date(2012, 1, 2)
    store.readings.upsert(make_readings_df(spark, {("m", day): [1]}))
    plan = get_query_plan(
        search_readings(store.readings.read(), Search((day, day)), meters=["m"])
    )
    assert re.search(r"PartitionFilters: \[.*usage_date#\d+ >= 2012-01-02", plan)
    assert "EqualTo(meter_id,m)" in plan and "Exchange" not in plan


def test_small_request_batch_pushes_down_date_and_meter_filters(spark, store):
    days = [date(2012, 1, day) for day in (1, 2, 3, 4)]
    store.readings.upsert(
        make_readings_df(
            spark, {(meter, day): [day.day] for meter in "mn" for day in days}
        )
    )
    requests = [(1, "m", days[3], 2, 1), (2, "n", days[3], 2**31 - 1, 2**31 - 1)]
    result = searching.answer_lookbacks(
        make_df(spark, "lookback_requests", requests), store
    )
    assert re.search(
        r"PartitionFilters: \[.*>= 2012-01-02.*<= 2012-01-03", get_query_plan(result)
    )
    assert (
        "GreaterThanOrEqual(meter_id,m), LessThanOrEqual(meter_id,m)"
        in get_query_plan(result)
    )
    assert collect_sorted_rows(result, "date_key", "usage_kwh", "average_kwh") == [
        (1, 3, 2.5),
        (2, 2, 2.5),
    ]
    assert searching.answer_searches(
        make_df(spark, "search_requests", []), store
    ).isEmpty()


def test_versions_are_deduplicated_before_shuffle(spark, sample_tables):
    plan_tree = get_query_plan(search.scan_readings(spark, sample_tables)).split(
        "\n\n"
    )[0]
    assert re.findall("MapInArrow|Sort|Exchange", plan_tree) == [
        "MapInArrow",
        "Sort",
        "Exchange",
        "MapInArrow",
    ]
    totals_plan = get_query_plan(summaries.daily_usage(spark, sample_tables))
    assert "partial_max_by" in totals_plan and "Sort" not in totals_plan


def test_daily_totals_prune_unused_columns_and_parse_dates_once(spark, sample_tables):
    plan = get_query_plan(summaries.daily_usage(spark, sample_tables))
    assert not re.search("received_at|end_minute|flag_place", plan)
    assert plan.count("concat_ws") == 1


@pytest.mark.parametrize(
    "query",
    [
        search.meter_search,
        summaries.lookback_by_request,
        summaries.summary_range,
        baselines.weekday_profile,
        baselines.curtailment_performance,
        quality.day_completeness,
        quality.fill_missing_intervals,
        quality.fill_missing_temperature,
        consumption.top_consumers,
        consumption.coincident_peak,
        models.smoothed_daily_usage,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, sample_tables, many_tasks, query
):
    plan = get_query_plan(query(spark, sample_tables))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas|Arrow", plan
    )


def test_coincident_peak_reuses_exchange(spark, sample_tables):
    result = consumption.coincident_peak(spark, sample_tables)
    result.collect()
    assert "ReusedExchange" in get_query_plan(result)


@pytest.fixture
def broadcast_keys(spark, sample_tables, configure):
    """Return a function that extracts a query's broadcast join keys under Spark's default broadcast threshold."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})

    def get_broadcast_keys(query) -> str:
        plans, df_class = [], type(spark.range(0))
        checkpoint = df_class.checkpoint
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                df_class,
                "checkpoint",
                lambda df: plans.append(get_query_plan(df)) or checkpoint(df),
            )
            plans.append(get_query_plan(query(spark, sample_tables)))
        return " ".join(
            re.findall(r"\) BroadcastHashJoin.*\nLeft keys (.*)", "".join(plans))
        )

    return get_broadcast_keys


@pytest.mark.parametrize(
    "query",
    [models.end_use_split, models.weather_regression, consumption.usage_by_temperature],
)
def test_daily_temperature_join_avoids_broadcast(broadcast_keys, query):
    assert "meter_id" not in broadcast_keys(query)


def test_nearest_temperature_lookup_avoids_broadcast(broadcast_keys):
    assert "meter_id" not in broadcast_keys(quality.fill_missing_temperature)


def test_inspection_ranking_does_not_broadcast_weather(broadcast_keys):
    assert "meter_id" not in broadcast_keys(models.irregular_meter_scores)


def test_weather_merge_does_not_broadcast_meter_days(broadcast_keys):
    assert "meter_id" not in broadcast_keys(summaries.merge_weather)


def test_delivery_screening_avoids_collect_list(spark):
    history_df = make_readings_df(
        spark, {("m", date(2012, 1, day)): [day, 2] for day in range(1, 9)}
    )
    verdicts_df = delivery_verdicts(
        make_readings_df(spark, {("m", date(2012, 1, 9)): [4, 3]}), history_df
    )
    assert "collect_list" not in get_query_plan(verdicts_df)
    assert collect_sorted_rows(verdicts_df, "expected_kwh", "verdict") == [
        (6.5, "passed")
    ]


def test_usage_by_meter_partition_count_scales_with_record_count(
    spark, sample_tables, monkeypatch
):
    inputs = Inputs(spark, sample_tables)
    monkeypatch.setattr("meterloom.plans.inputs._RECORDS_PER_TASK", 500)
    plan = get_query_plan(inputs.usage_by_meter())
    (num_partitions,) = re.findall(
        r"hashpartitioning\(meter_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert int(num_partitions) * 500 >= inputs.table("meter_readings").count()


@pytest.mark.parametrize("extreme, start", [("highest", 15), ("lowest", 45)])
def test_daily_extreme_pre_aggregates_without_sorting_readings(spark, extreme, start):
    curve = [5, 5.000001, 5.000001, -1.000001, -1, -1.000001]
    result = search_readings(
        make_readings_df(spark, {("m", date(2012, 1, 2)): curve}),
        Search(extreme=extreme),
    )
    assert (
        re.findall(r"\w*Aggregate|Sort", get_query_plan(result).split("\n\n")[0])[-1]
        == "HashAggregate"
    )
    assert collect_sorted_rows(result, "start_minute") == [(start,)]


@pytest.mark.parametrize("query", [search.daypart_min, search.daypart_max])
def test_daily_extremes_prune_unused_columns_before_shuffle(spark, empty_tables, query):
    assert not re.search(
        "received_at|end_minute", get_query_plan(query(spark, empty_tables))
    )
