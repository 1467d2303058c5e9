"""Meter-to-account mappings from the customer list."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.operators.joins import lookup_join
from meterloom.operators.ordering import with_row_number

MeterSelection = DataFrame | Collection[str] | None


def valid_listings(customers: DataFrame) -> DataFrame:
    """Return listings with a non-null meter ID and account ID."""
    return customers.select("meter_id", "account_id").filter(
        F.col("meter_id").isNotNull() & F.col("account_id").isNotNull()
    )


def listed_meters(customers: DataFrame) -> DataFrame:
    """Map each listed meter to its owning account, using the highest account ID if there are several."""
    return (
        valid_listings(customers)
        .groupBy("meter_id")
        .agg(F.max("account_id").alias("account_id"))
    )


def filter_listed_accounts(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Filter to rows whose account has at least one listed meter."""
    return lookup_join(
        df,
        valid_listings(customers).select("account_id").distinct(),
        ["account_id"],
        "left_semi",
    )


def filter_meters(df: DataFrame, selection: MeterSelection) -> DataFrame:
    """Filter to the selected meters: a small collection of IDs, a DataFrame of any size, or None for all."""
    if selection is None:
        return df
    if isinstance(selection, DataFrame):
        return lookup_join(
            df, selection.select("meter_id").distinct(), ["meter_id"], "left_semi"
        )
    return df.filter(F.col("meter_id").isin(list(selection)))


def customers_by_account(customers: DataFrame) -> DataFrame:
    """Deduplicate listings, number them in account order and flag those whose account owns the meter."""
    numbered = with_row_number(
        valid_listings(customers).distinct(), ["account_id", "meter_id"]
    )
    owners = listed_meters(numbered).withColumnRenamed("account_id", "holder")
    return lookup_join(numbered, owners, ["meter_id"]).select(
        F.col("position").alias("list_position"),
        "account_id",
        "meter_id",
        (F.col("account_id") == F.col("holder")).alias("holds_meter"),
    )
