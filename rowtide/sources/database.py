"""Source tables read over JDBC, for snapshots and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.spec import TableSpec


@dataclass(frozen=True)
class SourceDatabase:
    """A JDBC source with up to `connections` parallel readers. `properties` holds credentials."""

    url: str
    connections: int = 8
    fetch_rows: int = 10_000
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a full table in parallel, range-partitioned on its first primary key column."""
        reader = spark.read.format("jdbc")
        min_key, max_key = reader.options(**self.bounds_options(spec)).load().first()
        df = (
            spark.read.format("jdbc")
            .options(**self.scan_options(spec, min_key, max_key))
            .load()
        )
        return df.select(
            *(F.col(f.name).cast(f.data_type).alias(f.name) for f in spec.fields)
        )

    def bounds_options(self, spec: TableSpec) -> dict[str, str]:
        """Return JDBC options for the min/max key query, which is served by the database's index."""
        key = spec.keys[0]
        query = f"SELECT min({key}) AS lowest, max({key}) AS highest FROM {spec.schema}.{spec.name}"
        return {**self.properties, "url": self.url, "query": query}

    def scan_options(
        self, spec: TableSpec, lowest: object, highest: object
    ) -> dict[str, str]:
        """Return JDBC scan options. The bounds set the partition stride and do not filter rows."""
        options = {
            **self.properties,
            "url": self.url,
            "dbtable": f"{spec.schema}.{spec.name}",
            "fetchsize": str(self.fetch_rows),
        }
        if lowest is None:
            return options
        return {
            **options,
            "partitionColumn": spec.keys[0],
            "lowerBound": str(lowest),
            "upperBound": str(highest),
            "numPartitions": str(self.connections),
        }
