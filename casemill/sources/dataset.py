"""Reader for datasets: directories containing a Parquet snapshot of every layer."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from casemill import schemas
from casemill.schemas import Staging, StarSchema

TABLE_SCHEMAS = {
    "feed_reports": schemas.FEED,
    "bronze_files": schemas.FILE_ARCHIVE,
    "staged_reports": schemas.STAGED_REPORTS,
    "staged_drugs": schemas.STAGED_DRUGS,
    "staged_reactions": schemas.STAGED_REACTIONS,
    "history_events": schemas.EVENTS,
    "history_drugs": schemas.DRUG_FACTS,
    "history_reactions": schemas.REACTIONS,
    "drug_ingredients": schemas.INGREDIENTS,
    "load_cursors": schemas.CURSORS,
}

# Maps each StarSchema field to its dataset table name.
STAR_TABLE_NAMES = {
    "events": "history_events",
    "drugs": "history_drugs",
    "reactions": "history_reactions",
    "ingredients": "drug_ingredients",
}


class Dataset:
    """Read-only access to the tables at ``<location>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(f"{self.location}/{name}.parquet")

    def staging(self) -> Staging:
        """Read the staged rows that have not been published yet."""
        return Staging(*[self.table(f"staged_{field}") for field in Staging._fields])

    def star(self) -> StarSchema:
        """Read the existing star schema tables."""
        return StarSchema(
            **{field: self.table(name) for field, name in STAR_TABLE_NAMES.items()}
        )

    def cursor(self, name: str) -> Row:
        """Return the ``load`` or ``download`` job's cursor, or an all-None row if none is saved."""
        cursor_row = (
            self.table("load_cursors").filter(col("cursor_name") == name).first()
        )
        return cursor_row or Row(**dict.fromkeys(schemas.CURSORS.names))
