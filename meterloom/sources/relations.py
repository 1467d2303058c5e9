"""Inputs read from external systems, such as customer and weather data."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom.sources.catalog import SCHEMAS


@dataclass(frozen=True)
class Relation:
    """An external table or view, defined by a Spark data source format and its options.

    For a database, `format` is "jdbc" and `options` holds the URL, view name and credentials. For large views, also
    set the partitioning options to read over parallel connections. `columns` maps input table column names to source
    column names where they differ. Options are excluded from the repr because they may contain a password.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the source and conform it to the named input table's schema. Downstream filters are pushed down."""
        source_df = spark.read.format(self.format).options(**self.options).load()
        target_schema = StructType.fromDDL(SCHEMAS[table_name])
        renamed_df = source_df.select(
            *(
                F.col(self.columns.get(name, name)).alias(name)
                for name in target_schema.names
            )
        )
        # Cast only where types differ: even a varchar-to-string cast would block predicate pushdown to a database.
        columns_to_cast = [
            column
            for column in target_schema
            if renamed_df.schema[column.name].dataType != column.dataType
        ]
        return renamed_df.withColumns(
            {
                column.name: F.col(column.name).cast(column.dataType)
                for column in columns_to_cast
            }
        )
