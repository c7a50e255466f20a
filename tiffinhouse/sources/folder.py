"""Read tables from a folder containing one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import Table, stg
from tiffinhouse.session import configure
from tiffinhouse.storage.warehouse import Tables, Warehouse

_SEED_TABLES = (*stg.JSON_TABLES, stg.LOAD_STATE)


class Folder:
    """Exported source and staging tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self._path = path.rstrip("/")

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self._path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read the table using its declared schema."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def as_warehouse(self) -> Warehouse:
        """Create a scratch warehouse with its staging layer seeded from this folder."""
        warehouse = Warehouse.scratch(self.spark)
        self.seed(warehouse)
        return warehouse

    def seed(self, warehouse: Warehouse) -> None:
        """Seed the warehouse with this folder's staged records and cursors, skipping tables that already exist."""
        available_tables = [
            table
            for table in _SEED_TABLES
            if warehouse.file_system.exists(self.path(table))
        ]
        if not available_tables:
            raise FileNotFoundError(f"There are no staging tables in {self._path}")
        with warehouse.transaction() as transaction:
            for table in available_tables:
                if not warehouse.exists(table):
                    transaction.adopt(table, self.path(table))


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the warehouse at `path` if one exists, otherwise open the path as a folder of Parquet tables."""
    warehouse = Warehouse(spark, path)
    return warehouse if warehouse.contents().tables else Folder(spark, path)
