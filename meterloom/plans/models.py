"""Queries that fit statistical and machine learning models to the readings."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.models import daily_patterns, degree_days, end_uses, forecasts
from meterloom.models.inspection import inspection_ranking
from meterloom.models.level_shifts import level_segments
from meterloom.models.neighbours import mean_curves, nearest_meters
from meterloom.models.shapes import ShapeClusters, ShapeComponents, day_shapes
from meterloom.plans.inputs import Inputs
from meterloom.plans.settings import AS_OF, DAILY_FORECAST_DAYS, INTERVAL_FORECAST_DAYS
from meterloom.workspace import checkpoint, make_unique_path


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's base load and its heating and cooling sensitivity."""
    return degree_days.weather_regression(_weather_days(Inputs(spark, data_dir)))


def balance_point_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's balance point, the outdoor temperature below which heating starts."""
    return degree_days.balance_point_fit(_weather_days(Inputs(spark, data_dir)))


def robust_weather_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's base load and heating response with a fit robust to vacancies and other outliers."""
    return degree_days.robust_weather_fit(_weather_days(Inputs(spark, data_dir)))


def usage_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a meter's usage is far above or below its normal level."""
    return cast_decimals_to_double(
        daily_patterns.find_outlier_days(Inputs(spark, data_dir).daily())
    )


def smoothed_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each meter's expected daily usage from a smoothed level and weekly seasonality, updated daily."""
    return daily_patterns.smoothed_usage(Inputs(spark, data_dir).daily())


def usage_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each meter's complete days at change points where usage shows a sustained level shift."""
    return level_segments(Inputs(spark, data_dir).daily())


def like_for_like_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate expected usage from meter and date fixed effects, controlling for meters joining or leaving."""
    return daily_patterns.fixed_effects_usage(Inputs(spark, data_dir).daily())


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save six load shape clusters, then assign each complete meter-day to one."""
    shapes = day_shapes(Inputs(spark, data_dir).usage_by_meter())
    model = ShapeClusters.fit(shapes)
    model.save(spark, make_unique_path(spark, "shape-clusters"))
    return model.assign(shapes)


def load_shape_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the top three principal components of the load shapes, then score each complete meter-day."""
    shapes = day_shapes(Inputs(spark, data_dir).usage_by_meter())
    model = ShapeComponents.fit(shapes)
    model.save(spark, make_unique_path(spark, "shape-components"))
    return model.score(shapes)


def similar_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's five nearest neighbours by daily load curve, for use as peers or curtailment controls."""
    return nearest_meters(mean_curves(Inputs(spark, data_dir).usage_by_meter()))


def daily_usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's daily usage for two weeks from the as-of date and join the actuals."""
    inputs = Inputs(spark, data_dir)
    daily = checkpoint(inputs.daily())
    forecast = forecasts.daily_forecast(
        daily, inputs.temperatures(), AS_OF, DAILY_FORECAST_DAYS
    )
    return cast_decimals_to_double(forecasts.with_daily_actuals(forecast, daily))


def interval_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's 15-minute load for one week from the as-of date and join the actuals."""
    inputs = Inputs(spark, data_dir)
    history = inputs.usage_by_meter()
    forecast = forecasts.interval_forecast(
        history, inputs.temperatures(), AS_OF, INTERVAL_FORECAST_DAYS
    )
    actual = inputs.usage(forecasts.horizon_dates(AS_OF, INTERVAL_FORECAST_DAYS))
    return cast_decimals_to_double(forecasts.with_interval_actuals(forecast, actual))


def irregular_meter_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all meters for field inspection, with each meter's fault and tampering indicators."""
    inputs = Inputs(spark, data_dir)
    return inspection_ranking(inputs.usage_by_meter(), inputs.temperatures())


def end_use_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each reading into always-on, heating, cooling and other load."""
    inputs = Inputs(spark, data_dir)
    return end_uses.disaggregate_end_uses(
        inputs.usage_by_meter(), inputs.temperatures()
    )


def _weather_days(inputs: Inputs) -> DataFrame:
    return degree_days.weather_days(inputs.daily(), inputs.temperatures())
