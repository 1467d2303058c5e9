"""Test that sketch estimates stay within their stated error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.operators.sketches import active_meters, find_heavy_hitters
from meterloom.plans import consumption
from meterloom.plans.sql import with_shared_ctes
from tests.support import run_sql


def test_percentiles_stay_within_rank_error_bound(spark, tables):
    exact = run_sql(
        with_shared_ctes(
            "SELECT daypart, list(kwh::DOUBLE) FROM current_readings GROUP BY 1"
        ),
        tables,
    )
    kwh_by_daypart = dict(zip(*exact.to_pydict().values()))
    estimates = consumption.approx_kwh_quantiles(spark, tables).collect()
    assert len(estimates) == len(kwh_by_daypart)
    for daypart, count, *percentiles in estimates:
        kwh = np.array(kwh_by_daypart[daypart])
        assert count == len(kwh)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert (kwh < estimate).sum() <= (quantile + 0.001) * count + 1
            assert (kwh <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_active_meters_match_exact_counts(spark, tables):
    exact_sql = with_shared_ctes("""
        SELECT d.usage_date, count(DISTINCT meter_id) FILTER (d.usage_date = e.usage_date),
               count(DISTINCT meter_id) FILTER (d.usage_date - e.usage_date < 7), count(DISTINCT meter_id)
        FROM (SELECT DISTINCT usage_date FROM daily) d
        JOIN daily e ON d.usage_date - e.usage_date BETWEEN 0 AND 59
        GROUP BY 1
    """)
    expected = {
        day: counts
        for day, *counts in zip(*run_sql(exact_sql, tables).to_pydict().values())
    }
    estimates = {
        day: counts
        for day, *counts in consumption.approx_active_meters(spark, tables).collect()
    }
    assert estimates == {
        day: pytest.approx(counts, abs=1) for day, counts in expected.items()
    }


def test_active_meters_stay_within_tolerance_at_high_cardinality(spark):
    records_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS meter_id",
        "DATE '2012-01-01' + int(id / 100000) * 6 AS usage_date",
    )
    estimates = [counts for _, *counts in sorted(active_meters(records_df).collect())]
    np.testing.assert_allclose(
        estimates, np.array([[1, 1, 1], [1, 2, 2], [1, 2, 2]]) * 100_000, rtol=0.04
    )


def test_finds_heavy_hitters_with_more_meters_than_counters(spark):
    # Three synthetic meters account for 30%, 2% and 0.9% of the rows with a meter ID; the rest have one row each.
    meter_id_expr = """CASE WHEN id >= 200000 THEN if(id % 2 = 0, ' ', NULL) WHEN id % 1000 < 300 THEN ' default '
                WHEN id % 1000 < 320 THEN 'chatty' WHEN id % 1000 < 329 THEN 'busy' ELSE string(id) END"""
    raw_df = spark.range(220_000).select(
        F.expr(meter_id_expr).alias("meter_id"),
        F.expr("TIMESTAMP_NTZ '2012-01-01 23:59:59'").alias("received_at"),
    )
    heavy_hitters = find_heavy_hitters(raw_df).collect()
    assert {(str(row.week_start), row.week_rows) for row in heavy_hitters} == {
        ("2011-12-26", 200_000)
    }
    estimates = {row.meter_id: row.row_estimate for row in heavy_hitters}
    assert estimates == pytest.approx({"default": 60_000, "chatty": 4_000}, abs=200)
