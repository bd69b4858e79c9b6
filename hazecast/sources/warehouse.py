"""The warehouse directory that holds the tables maintained by the jobs."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.readings import current_readings
from hazecast.schema import BRONZE, GOLD, SILVER, TableSpec
from hazecast.session import new_scratch_dir
from hazecast.sources import folders
from hazecast.sources.inputs import find_table
from hazecast.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables under ``root``. An unwritten table is seeded from the same-named table in the read-only ``source``.

    Commits are timestamped with ``clock``, which defaults to the current time.
    """

    spark: SparkSession
    root: str
    source: str | None = None
    clock: datetime | None = None

    def __post_init__(self) -> None:
        if self.source and not folders.exists(self.spark, self.source):
            raise FileNotFoundError(f"The source folder {self.source} does not exist.")

    @classmethod
    def scratch(cls, spark: SparkSession, source: str | None = None) -> "Warehouse":
        """Create a warehouse in the session's shared scratch directory, to run a job without modifying its input."""
        return cls(spark, new_scratch_dir(spark), source)

    def at(self, now: datetime | None) -> "Warehouse":
        """Return a copy with its clock set to ``now``, falling back to the existing clock and then the current time."""
        return replace(self, clock=now or self.clock or datetime.now(UTC))

    def locate(self, relative_path: str) -> str:
        """Resolve a directory referenced by a stored row against ``root``, falling back to ``source``."""
        warehouse_path = f"{self.root}/{relative_path}"
        return (
            warehouse_path
            if self.source is None or folders.exists(self.spark, warehouse_path)
            else f"{self.source}/{relative_path}"
        )

    def _initial(self, spec: TableSpec) -> DataFrame | None:
        return find_table(self.spark, self.source, spec) if self.source else None

    def table(self, spec: TableSpec) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{spec.name}",
            spec,
            lambda: self._initial(spec),
            self.clock,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def stored_tables(self) -> list[Table]:
        """List all written tables for storage maintenance. They have a placeholder schema and cannot read rows."""
        tables = (
            self.table(TableSpec(name, "unread int"))
            for name in folders.list_names(self.spark, self.root)
        )
        return [table for table in tables if table.exists()]

    def superseded_folders(self) -> list[str]:
        """Return ``Table.superseded_folders`` for every table in the warehouse."""
        return [
            folder
            for table in self.stored_tables()
            for folder in table.superseded_folders()
        ]

    @property
    def bronze(self) -> Table:
        return self.table(BRONZE)

    @property
    def silver(self) -> Table:
        """The Silver table, with one row per city and timestamp. Source rows are deduplicated to the latest arrival."""
        path = f"{self.root}/{SILVER.name}"
        return Table(
            self.spark,
            path,
            SILVER,
            lambda: self._initial(SILVER),
            self.clock,
            unique=current_readings,
        )

    @property
    def gold(self) -> Table:
        return self.table(GOLD)
