"""Fixed schemas and a reader for the input tables, stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "meter_readings": (
        "load_seq bigint, received_at timestamp_ntz, meter_id string, usage_date string, "
        "start_time string, end_time string, kwh string, read_flag string"
    ),
    "interval_lines": LINES_SCHEMA,
    "customer_meters": "meter_id string, account_id bigint",
    "customer_weather": "meter_id string, account_id bigint, date_string string, avg_temp decimal(7,3)",
    "daily_summary": (
        "meter_id string, period_date date, date_key int, usage_kwh decimal(18,3), "
        "avg_temp decimal(7,3), account_id bigint"
    ),
    "summary_lines": LINES_SCHEMA,
    "search_requests": (
        "request_id bigint, search_type int, meter_id string, first_date date, last_date date, "
        "first_daypart int, last_daypart int, kwh_low decimal(18,6), kwh_high decimal(18,6)"
    ),
    "lookback_requests": "request_id bigint, meter_id string, as_of_date date, step_count int, step_days int",
    "curtailment_events": "event_id bigint, event_date date, first_daypart int, last_daypart int",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with an explicit schema, so no file is opened until a job runs."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
