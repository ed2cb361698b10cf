"""Warehouse storage: plain Parquet tables in ``silver`` and ``gold`` namespaces, and a load cursor.

Tables upserted by report are partitioned by id range. Tables appended to by source file are
partitioned by the month in the file name.
"""

from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from casemill import schemas
from casemill.schemas import Staging, StarSchema
from casemill.sources.folder import Folder
from casemill.sources.partitioned import (
    SINGLE_PARTITION,
    PartitionedTable,
    Partitioning,
    by_id_range,
)

_PROGRESS_FILE = "progress.json"

BY_FILE_MONTH = Partitioning(
    "file_month", "coalesce(try_cast(replace(left(source_file, 7), '-') AS int), -1)"
)


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. If ``report_key`` is set, loads replace rows by that key."""

    namespace: str
    name: str
    schema: StructType = field(compare=False)
    report_key: str | None = None

    @property
    def full_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def partitioning(self) -> Partitioning:
        if self.report_key is not None:
            return by_id_range(self.report_key)
        return BY_FILE_MONTH if "source_file" in self.schema.names else SINGLE_PARTITION


STAGED_REPORTS = Table("silver", "staged_reports", schemas.STAGED_REPORTS)
STAGED_DRUGS = Table("silver", "staged_drugs", schemas.STAGED_DRUGS)
STAGED_REACTIONS = Table("silver", "staged_reactions", schemas.STAGED_REACTIONS)
REJECTED_REPORTS = Table("silver", "rejected_reports", schemas.REJECTED_REPORTS)
REJECTED_DRUGS = Table("silver", "rejected_drugs", schemas.STAGED_DRUGS)
REJECTED_REACTIONS = Table("silver", "rejected_reactions", schemas.STAGED_REACTIONS)
LOADED_FILES = Table("silver", "loaded_files", schemas.LOADED_FILES)
REPORT_VERSIONS = Table("silver", "report_versions", schemas.REPORT_VERSIONS, "id")
CLEANED_EVENTS = Table("silver", "int_events", schemas.EVENTS, "id")
CLEANED_DRUGS = Table("silver", "int_event_drugs", schemas.CLEANED_DRUGS, "event_id")
CLEANED_REACTIONS = Table(
    "silver", "int_event_reactions", schemas.REACTIONS, "event_id"
)
EVENT_FACT = Table("gold", "fact_event", schemas.EVENTS, "id")
DRUG_FACT = Table("gold", "fact_event_drug", schemas.DRUG_FACTS, "event_id")
REACTION_FACT = Table("gold", "fact_event_reaction", schemas.REACTIONS, "event_id")
DRUG_DIMENSION = Table("gold", "dim_drug_ingredient", schemas.INGREDIENTS)

STAGING_TABLES = (STAGED_REPORTS, STAGED_DRUGS, STAGED_REACTIONS)
REJECTED_TABLES = (REJECTED_REPORTS, REJECTED_DRUGS, REJECTED_REACTIONS)
CLEANED_TABLES = (CLEANED_EVENTS, CLEANED_DRUGS, CLEANED_REACTIONS)
FACT_TABLES = (EVENT_FACT, DRUG_FACT, REACTION_FACT)
STAR_TABLES = (*FACT_TABLES, DRUG_DIMENSION)
# Maps each fact table to the quarantine table for rows that fail data quality checks.
QUARANTINE_TABLES = {
    fact: Table(
        "quarantine",
        fact.name,
        StructType([*fact.schema]).add("reason", "string"),
        fact.report_key,
    )
    for fact in FACT_TABLES
}
ALL_TABLES = (
    *STAGING_TABLES,
    *REJECTED_TABLES,
    LOADED_FILES,
    REPORT_VERSIONS,
    *CLEANED_TABLES,
    *STAR_TABLES,
    *QUARANTINE_TABLES.values(),
)


@dataclass(frozen=True)
class Progress:
    """Load state persisted between runs.

    Attributes:
        cursor: the last file of the last completed batch.
        staging_pending: whether staging contains imported rows that no load has published yet.
        unfinished_months: the month partitions that may contain rows staged by an incomplete load.
        removals: the fields of the active :class:`~casemill.functions.names.NameRules`.
    """

    cursor: str | None = None
    staging_pending: bool = False
    unfinished_months: list[int] = field(default_factory=list)
    removals: dict[str, str | None] = field(default_factory=dict)


class Warehouse:
    """Access to the tables under a root directory. A missing directory is an empty warehouse."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark

    def __getitem__(self, table: Table) -> PartitionedTable:
        folder = self.folder.child(f"{table.namespace}/{table.name}")
        return PartitionedTable(folder, table.schema, table.partitioning)

    def holds(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return bool(self[table].partitions())

    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""
        return self[table].read()

    def star(self) -> StarSchema:
        """Read the four gold tables."""
        return StarSchema(*map(self.read, STAR_TABLES))

    def staging(self) -> Staging:
        """Read the three staging tables."""
        return Staging(*map(self.read, STAGING_TABLES))

    def progress(self) -> Progress:
        """Read the saved progress from storage, without caching."""
        return Progress(**(self.folder.read_state(_PROGRESS_FILE) or {}))

    def save_progress(self, **changes: object) -> None:
        """Atomically update the given :class:`Progress` fields."""
        self.folder.save_state(
            _PROGRESS_FILE, asdict(replace(self.progress(), **changes))
        )
