"""A job's input dataset and output folders."""

from pyspark.sql import SparkSession

from casemill.plans.load import adopt
from casemill.sources.dataset import STAR_TABLE_NAMES, Dataset
from casemill.sources.folder import Folder
from casemill.sources.warehouse import STAGING_TABLES, STAR_TABLES, Table, Warehouse

# Maps warehouse tables to the names of their snapshots in the dataset.
DATASET_NAMES = {table: table.name for table in STAGING_TABLES} | dict(
    zip(STAR_TABLES, STAR_TABLE_NAMES.values(), strict=True)
)


class Workspace:
    """A job's input ``data``, its landing folder ``bronze`` and its warehouse."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.data = Dataset(spark, data_dir)
        self.folder = Folder.for_work(spark, work_dir)
        self.bronze = self.folder.child("bronze")

    def restored_bronze(self) -> Folder:
        """Restore the dataset's archived files to the landing folder and return the folder."""
        self.bronze.write_files(self.data.table("bronze_files"))
        return self.bronze

    def warehouse(self, *seed_tables: Table, cursor: str | None = None) -> Warehouse:
        """Return the warehouse, initializing any missing ``seed_tables`` from the dataset."""
        warehouse = Warehouse(self.folder.child("warehouse"))
        if missing_tables := [
            table for table in seed_tables if not warehouse.holds(table)
        ]:
            snapshots = {
                table: self.data.table(DATASET_NAMES[table]) for table in missing_tables
            }
            adopt(warehouse, snapshots, cursor)
        return warehouse
