"""Queries on the customer list."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.functions.numbers import cast_decimals_to_double
from meterloom.operators import customers
from meterloom.operators.account_groups import account_groups
from meterloom.plans.inputs import Inputs
from meterloom.sources.relations import Relation


def customers_by_account(
    spark: SparkSession, data_dir: str, **relations: Relation
) -> DataFrame:
    """Return the customer list numbered in account order, flagging the account that owns each meter."""
    return customers.customers_by_account(
        Inputs(spark, data_dir, relations).table("customer_meters")
    )


def select_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed meters that have a look-back request, with their accounts."""
    inputs = Inputs(spark, data_dir)
    return customers.filter_meters(inputs.meters(), inputs.table("lookback_requests"))


def account_meter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that share meters, where usage may be reported to the wrong customer."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        account_groups(inputs.table("customer_meters"), inputs.usage())
    )
