"""Clean selected report versions and publish them to the star schema."""

from collections.abc import Callable
from functools import cached_property, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from casemill.functions.names import NameRules
from casemill.operators.clean import clean_drugs, clean_events, clean_reactions
from casemill.operators.dimension import build_drug_facts, build_new_ingredients
from casemill.operators.id_blocks import (
    TASK_COLUMN,
    TaskPlan,
    repartition_by_plan,
    plan_tasks,
)
from casemill.operators.id_sets import build_id_bitmap, exclude_ids
from casemill.operators.validate import report_id
from casemill.operators.versions import filter_entries_by_version
from casemill.runtime import (
    allows_broadcasts,
    run_concurrently,
    prevent_broadcast,
    stored,
)
from casemill.schemas import VERSION_KEY, Staging
from casemill.sources import warehouse as tables
from casemill.sources.warehouse import Table, Warehouse

_MAX_BROADCAST_DIMENSION_BYTES = 16 << 20


class Release:
    """A batch of valid staged versions, one per report, that replaces those reports' stored rows.

    ``ranges`` lists the id ranges covering the versions, if known. Tables in ``anew`` are fully
    overwritten. Every step is idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        versions: DataFrame,
        ranges: list[int] | None = None,
        anew: tuple[Table, ...] = (),
    ):
        self.rules = NameRules(**warehouse.progress().removals)
        events = clean_events(versions, keep=VERSION_KEY)
        self.events = stored(tables.EVENT_FACT.partitioning.gather(events))
        self._warehouse = warehouse
        self._ranges = (
            tables.EVENT_FACT.partitioning.of(self.events) if ranges is None else ranges
        )
        self._anew = anew
        self._bitmap_lock = Lock()
        self._staged: Staging | None = None
        self._tasks: list[TaskPlan] = []

    @cached_property
    def _bitmap(self) -> DataFrame | None:
        return build_id_bitmap(self.events)

    def cleaned(
        self, clean_fn: Callable[..., DataFrame], entries: DataFrame
    ) -> DataFrame:
        """Apply ``clean_fn`` to these versions' staged entries, partitioning them by id range.

        Filtering, deduplication and partitioning share one shuffle. If the ids are too skewed for
        that, each step gets its own shuffle, in which Spark splits the hot keys.
        """
        (task_plan,) = self._plan(entries)
        return self._cleaned(clean_fn, entries, task_plan)

    def _plan(self, *entries: DataFrame) -> list[TaskPlan]:
        return plan_tasks(
            self.events, *[df.select(report_id().alias("id")) for df in entries]
        )

    def _cleaned(
        self,
        clean_fn: Callable[..., DataFrame],
        entries: DataFrame,
        task_plan: TaskPlan,
    ) -> DataFrame:
        def filter_to_release(typed_df: DataFrame) -> DataFrame:
            if task_plan is None:
                return filter_entries_by_version(typed_df, self.events)
            versions = repartition_by_plan(self.events, "id", task_plan)
            return filter_entries_by_version(
                repartition_by_plan(typed_df, "event_id", task_plan),
                versions,
                within=[TASK_COLUMN],
            )

        cleaned_df = clean_fn(entries, self.rules, filter_to_release)
        return (
            tables.DRUG_FACT.partitioning.gather(cleaned_df)
            if task_plan is None
            else cleaned_df
        )

    def held_by(self, table: Table) -> DataFrame:
        """Return the ``id`` of each report in this release that already has rows in the table."""
        existing_ids = (
            self._warehouse[table]
            .read(self._ranges)
            .selectExpr(f"{table.report_key} AS id")
        )
        return self.events.select("id").join(
            prevent_broadcast(existing_ids), "id", "semi"
        )

    def put(self, table: Table, rows: DataFrame) -> None:
        """Replace all of the table's rows for these reports with ``rows``.

        Rows are replaced by report id, so a revision with an empty list also clears old entries.
        ``rows`` must be partitioned by id range, as each task writes its own rows. Retained rows
        are copied without a shuffle, unless the ids are too sparse or there are too many files.
        """
        target = self._warehouse[table]
        ranges = self._ranges
        if table in self._anew:
            target.overwrite(rows, laid_out=True)
            return
        if self._merges_into(table):
            with self._bitmap_lock:
                bitmap = self._bitmap
            if bitmap is None or target.is_fragmented(ranges):
                target.replace(
                    self.events.selectExpr(f"id AS {table.report_key}"), rows, ranges
                )
                return
            retained_df = exclude_ids(target.read(ranges), table.report_key, bitmap)
            rows = retained_df.unionByName(rows.select(table.schema.names))
        target.overwrite(rows, ranges, laid_out=True)

    def publish(self, staged: Staging) -> None:
        """Write the cleaned and gold tables, using only each version's own drugs and reactions.

        Versions are recorded last, so they count as published only once in all three fact tables.
        """
        self._staged, self._tasks = staged, self._plan(staged.drugs, staged.reactions)
        self._put_cleaned_and_facts()
        self.put(tables.REPORT_VERSIONS, self.events)

    def was_published_from(self, staged: Staging) -> bool:
        """Return whether :meth:`publish` read exactly the files backing the ``staged`` tables."""
        return self._staged is not None and all(
            {*published_df.inputFiles()} == {*current_df.inputFiles()}
            for published_df, current_df in zip(self._staged, staged, strict=True)
        )

    def republish(self, anew: tuple[Table, ...]) -> None:
        """Reprocess the same raw entries with the current rules. Call after :meth:`publish`.

        All cleaned and fact tables are rewritten. The rules do not affect which versions are valid
        and current, their event rows or their task sizes, so those are reused.
        """
        self.rules, self._anew = NameRules(**self._warehouse.progress().removals), anew
        self._put_cleaned_and_facts()

    def _put_cleaned_and_facts(self) -> None:
        drug_plan, reaction_plan = self._tasks
        drugs = self._cleaned(clean_drugs, self._staged.drugs, drug_plan)
        reactions = self._cleaned(
            clean_reactions, self._staged.reactions, reaction_plan
        )
        put_reaction_facts = partial(self.put, tables.REACTION_FACT)
        run_concurrently(
            self._warehouse.spark,
            partial(
                self._put_entries, tables.CLEANED_DRUGS, drugs, self._put_drug_facts
            ),
            partial(
                self._put_entries,
                tables.CLEANED_REACTIONS,
                reactions,
                put_reaction_facts,
            ),
            partial(self.put, tables.CLEANED_EVENTS, self.events),
            partial(self.put, tables.EVENT_FACT, self.events),
        )

    def _merges_into(self, table: Table) -> bool:
        """Return whether the table may have existing rows to retain in these id ranges."""
        if table in self._anew:
            return False
        return bool({*self._ranges} & {*self._warehouse[table].partitions()})

    def _put_entries(
        self,
        table: Table,
        cleaned_df: DataFrame,
        put_facts: Callable[[DataFrame], None],
    ) -> None:
        """Write a cleaned table and its fact table, computing ``cleaned_df`` only once.

        If the cleaned table retains no other rows in these ranges, the facts are built from it
        directly. Otherwise ``cleaned_df`` is materialized to avoid rereading the retained rows.
        """
        if self._merges_into(table):
            materialized_df = stored(cleaned_df)
            writes = partial(self.put, table, materialized_df), partial(
                put_facts, materialized_df
            )
            run_concurrently(self._warehouse.spark, *writes)
        else:
            self.put(table, cleaned_df)
            put_facts(self._warehouse[table].read(self._ranges))

    def _put_drug_facts(self, cleaned_df: DataFrame) -> None:
        extend_dimension(
            self._warehouse, cleaned_df, anew=tables.DRUG_DIMENSION in self._anew
        )
        self.put(
            tables.DRUG_FACT, build_partitioned_drug_facts(self._warehouse, cleaned_df)
        )


def build_partitioned_drug_facts(
    warehouse: Warehouse, cleaned_df: DataFrame
) -> DataFrame:
    """Build drug facts from cleaned drugs, preserving their id range partitioning.

    No shuffle is needed as long as the dimension's files are small enough to broadcast.
    """
    dimension = warehouse[tables.DRUG_DIMENSION]
    fits_broadcast = sum(dimension.file_sizes()) <= _MAX_BROADCAST_DIMENSION_BYTES
    if fits_broadcast and allows_broadcasts(warehouse.spark):
        return build_drug_facts(cleaned_df, broadcast(dimension.read()))
    return tables.DRUG_FACT.partitioning.gather(
        build_drug_facts(cleaned_df, prevent_broadcast(dimension.read()))
    )


def extend_dimension(
    warehouse: Warehouse, drug_names: DataFrame, anew: bool = False
) -> None:
    """Assign and store ids for new product/substance pairs in the cleaned ``drug_names``."""
    dimension = warehouse[tables.DRUG_DIMENSION]
    if anew:
        dimension.overwrite(build_new_ingredients(drug_names, dimension.read([])))
    else:
        dimension.append(build_new_ingredients(drug_names, dimension.read()))
