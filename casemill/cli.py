"""Command-line interface. Each subcommand is one schedulable task and exits with 1 on failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from casemill.analytics import (
    adhoc,
    co_reporting,
    duplicates,
    exports,
    network,
    profiles,
    signals,
    sketches,
    volume,
)
from casemill.functions.names import NameRules
from casemill.jobs.catalog import all_jobs
from casemill.models import clusters, shrinkage
from casemill.operators.manifest import DEFAULT_BATCH_SIZE, UnknownCursorError
from casemill.operators.validate import InvalidReportsError
from casemill.plans import backlog, compaction, maintenance
from casemill.plans.ingest import DEFAULT_FIRST_DAY, ingest
from casemill.plans.load import WarehouseNotEmptyError, adopt, load_late, load_unseen
from casemill.quality import checks, completeness, doses
from casemill.quality.landing import field_usage, page_gaps, scan_summary
from casemill.runtime import build_session
from casemill.schemas import FEED
from casemill.sources.folder import Folder
from casemill.sources.warehouse import ALL_TABLES, STAR_TABLES, Warehouse
from casemill.streaming.loader import start_loading

_log = logging.getLogger("casemill")

_REPORTS = {
    report.__name__: report
    for report in (
        volume.top_substances,
        volume.ingredient_report_counts,
        volume.monthly_report_volume,
        volume.substance_monthly_volume,
        volume.substance_volume_spikes,
        co_reporting.co_reported_drugs,
        co_reporting.co_reported_substances,
        co_reporting.substance_partners,
        co_reporting.drug_pairs,
        co_reporting.frequent_substance_sets,
        network.co_report_components,
        network.co_report_communities,
        network.substance_centrality,
        profiles.substance_seriousness_profile,
        profiles.reaction_outcome_profile,
        profiles.patient_demographics,
        profiles.treatment_duration,
        profiles.reporting_lag,
        signals.top_reactions_per_substance,
        signals.disproportionality_signals,
        signals.signal_onsets,
        signals.adjusted_signals,
        signals.pair_reaction_signals,
        shrinkage.shrunk_signal_scores,
        clusters.substance_reaction_clusters,
        sketches.approx_substance_reports,
        sketches.approx_dose_quantiles,
        sketches.approx_frequent_pairs,
        duplicates.duplicate_case_groups,
        duplicates.substance_case_counts,
        duplicates.link_near_duplicate_cases,
        exports.serious_drug_extract,
        exports.report_cases,
        checks.repeated_ids,
        checks.missing_values,
        checks.orphan_keys,
        checks.unaccepted_roles,
        checks.broken_grain,
        completeness.column_profile,
        doses.dose_outliers,
    )
}
_AUDITS = {audit.__name__: audit for audit in (scan_summary, page_gaps, field_usage)}


class CommandError(Exception):
    """Raised for an expected command failure that the error message fully explains."""


_EXPECTED_ERRORS = (
    CommandError,
    compaction.CompactionError,
    InvalidReportsError,
    UnknownCursorError,
    WarehouseNotEmptyError,
)


class _Commands:
    """Subcommand handlers. Each method's docstring is used as its help text at runtime."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options

    def run(self) -> None:
        """Land the feed as JSON pages, then load them into the warehouse."""
        options = self._options
        backlog.ingest_and_load(
            self._feed(),
            Folder(self._spark, options.landing),
            self._warehouse(),
            options.last_day,
            options.first_day,
            options.batch_size,
        )

    def ingest(self) -> None:
        """Land the feed as JSON pages, going on from the saved page."""
        options = self._options
        landing = Folder(self._spark, options.landing)
        ingest(self._feed(), landing, options.last_day, options.first_day)

    def load(self) -> None:
        """Load the files after the saved cursor, batch by batch."""
        options = self._options
        backlog.drain_backlog(
            self._warehouse(),
            self._landing(),
            options.batch_size,
            options.batches_at_once,
            options.strict,
        )

    def load_unseen(self) -> None:
        """Load every page file that staging has not seen, also behind the cursor."""
        options = self._options
        load_unseen(self._warehouse(), self._landing(), options.strict, options.changed)

    def load_late(self) -> None:
        """Load the pages that landed behind the cursor, and list what became of their reports."""
        self._deliver(load_late(self._loaded_warehouse(), self._landing()))

    def stream(self) -> None:
        """Load page files as a stream, in whatever order they arrive."""
        options = self._options
        start_loading(
            self._warehouse(),
            self._landing(),
            options.files_per_increment,
            options.interval,
        ).awaitTermination()

    def adopt(self) -> None:
        """Start a new warehouse from a Parquet export of an existing star schema."""
        exported_tables = {
            table: self._spark.read.parquet(
                f"{self._options.export}/{table.name}.parquet"
            )
            for table in STAR_TABLES
        }
        adopt(self._warehouse(), exported_tables, self._options.cursor)

    def audit(self) -> None:
        """Look into the landing folder, for instance for pages to download again."""
        self._deliver(_AUDITS[self._options.audit](self._landing()))

    def rebuild(self) -> None:
        """Rebuild the cleaned tables and the star schema from staging alone."""
        maintenance.rebuild(self._loaded_warehouse())

    def refresh(self) -> None:
        """Clean and publish all of staging again under new name rules, keeping every drug id."""
        options = self._options
        rules = NameRules(
            options.from_products, options.from_substances, options.from_reactions
        )
        maintenance.refresh(self._loaded_warehouse(), rules)

    def repair(self) -> None:
        """Move the rows that fail a data test to the quarantine, then run the tests."""
        _print_check_results(maintenance.repair(self._loaded_warehouse()))

    def compact(self) -> None:
        """Fold the small files of many loads into files of a target size."""
        compaction.compact(self._loaded_warehouse(), self._options.file_mb << 20)

    def check(self) -> None:
        """Run the data tests, and fail if one of severity 'error' does."""
        _print_check_results(
            checks.build_quality_report(self._loaded_warehouse().star())
        )

    def sql(self) -> None:
        """Answer a SQL query over the star schema."""
        self._deliver(
            adhoc.run_sql(self._loaded_warehouse().star(), self._options.query)
        )

    def report(self) -> None:
        """Run an analysis on the warehouse."""
        report = _REPORTS[self._options.report]
        substance = self._options.substance
        if (
            substance is not None
            and "substance" not in inspect.signature(report).parameters
        ):
            raise CommandError(f"{report.__name__} cannot be limited to one substance.")
        filter_kwargs = {} if substance is None else {"substance": substance}
        self._deliver(report(self._loaded_warehouse().star(), **filter_kwargs))

    def job(self) -> None:
        """Run a ready-made job on a dataset."""
        self._deliver(all_jobs()[self._options.job](self._spark, self._options.data))

    def _feed(self) -> DataFrame:
        return self._spark.read.schema(FEED).parquet(self._options.feed)

    def _landing(self) -> Folder:
        landing = Folder(self._spark, self._options.landing)
        if not landing.exists():
            raise CommandError(f"There is no landing folder at {landing.uri}.")
        return landing

    def _warehouse(self) -> Warehouse:
        return Warehouse(Folder(self._spark, self._options.warehouse))

    def _loaded_warehouse(self) -> Warehouse:
        warehouse = self._warehouse()
        if not any(map(warehouse.holds, ALL_TABLES)):
            raise CommandError(f"Nothing has been loaded into {warehouse.folder.uri}.")
        return warehouse

    def _deliver(self, result: DataFrame) -> None:
        if self._options.output is None:
            result.show(self._options.rows, truncate=60)
        else:
            result.write.parquet(self._options.output)


def _print_check_results(report: DataFrame) -> None:
    results = report.collect()
    for row in results:
        qualified_column = f"{row.table_name}.{row.column_name}"
        print(
            f"{row.status:<6}{row.check_name:<16}{qualified_column:<40}{row.failures:>10}"
        )
    if error_count := sum(row.status == checks.ERROR for row in results):
        raise CommandError(f"{error_count} of {len(results)} data tests failed.")


def _argument_specs() -> dict[str, dict]:
    # Ingest only complete days by default, so pages do not have to be reloaded.
    yesterday = datetime.now(UTC).date() - timedelta(days=1)
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    pattern_spec = {"metavar": "PATTERN"}
    return {
        "--feed": {
            "required": True,
            "help": "Parquet table of the source's nested reports",
        },
        "--landing": {"required": True, "help": "folder of JSON pages"},
        "--warehouse": {"required": True, "help": "folder of the warehouse"},
        "--data": {"required": True, "help": "folder of the dataset's Parquet tables"},
        "--export": {
            "required": True,
            "help": "folder of fact_event.parquet and the other three",
        },
        "--cursor": {"help": "name of the last page file that the export includes"},
        "--first-day": {
            **date_spec,
            "default": DEFAULT_FIRST_DAY,
            "help": "default: %(default)s",
        },
        "--last-day": {**date_spec, "default": yesterday, "help": "default: yesterday"},
        "--batch-size": _count_option(DEFAULT_BATCH_SIZE, "files per batch"),
        "--batches-at-once": _count_option(
            None, "batches computed together, if not by warehouse size"
        ),
        "--files-per-increment": _count_option(
            None, "files per increment, if not by folder size"
        ),
        "--file-mb": _count_option(
            compaction.DEFAULT_FILE_BYTES >> 20, "target size of a file in MB"
        ),
        "--changed": {
            "action": "store_true",
            "help": "also take pages rewritten since their load",
        },
        "--from-products": {
            **pattern_spec,
            "help": "remove its first match from product names",
        },
        "--from-substances": {
            **pattern_spec,
            "help": "remove its first match from substance names",
        },
        "--from-reactions": {
            **pattern_spec,
            "help": "remove its first match from reaction names",
        },
        "--interval": {
            "help": "keep running and look for files this often, e.g. '1 minute'"
        },
        "--strict": {
            "action": "store_true",
            "help": "stop at a batch with an invalid report",
        },
        "--substance": {"help": "limit the analysis to this normalized substance name"},
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--rows": _count_option(20, "rows to print if there is no --output"),
        "query": {"help": "Spark SQL over gold.fact_event and the other three tables"},
        "audit": {"choices": sorted(_AUDITS)},
        "report": {
            "choices": sorted(_REPORTS),
            "metavar": "REPORT",
            "help": "%(choices)s",
        },
        "job": {"choices": sorted(all_jobs()), "metavar": "JOB", "help": "%(choices)s"},
    }


def _count_option(default: int | None, description: str) -> dict:
    def positive_number(text: str) -> int:
        if int(text) < 1:
            raise ValueError(text)
        return int(text)

    help_text = (
        description if default is None else f"{description} (default: {default})"
    )
    return {
        "type": positive_number,
        "default": default,
        "metavar": "N",
        "help": help_text,
    }


def _build_parser() -> argparse.ArgumentParser:
    args_by_command: dict[Callable[[_Commands], None], str] = {
        _Commands.run: "--feed --landing --warehouse --first-day --last-day --batch-size",
        _Commands.ingest: "--feed --landing --first-day --last-day",
        _Commands.load: "--landing --warehouse --batch-size --batches-at-once --strict",
        _Commands.load_unseen: "--landing --warehouse --strict --changed",
        _Commands.load_late: "--landing --warehouse --output --rows",
        _Commands.stream: "--landing --warehouse --files-per-increment --interval",
        _Commands.adopt: "--export --warehouse --cursor",
        _Commands.audit: "audit --landing --output --rows",
        _Commands.rebuild: "--warehouse",
        _Commands.refresh: "--warehouse --from-products --from-substances --from-reactions",
        _Commands.repair: "--warehouse",
        _Commands.compact: "--warehouse --file-mb",
        _Commands.check: "--warehouse",
        _Commands.sql: "query --warehouse --output --rows",
        _Commands.report: "report --warehouse --substance --output --rows",
        _Commands.job: "job --data --output --rows",
    }
    arg_specs = _argument_specs()
    parser = argparse.ArgumentParser(
        "casemill", description="Drug adverse-event data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_names in args_by_command.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        options.command(_Commands(build_session(), options))
    except _EXPECTED_ERRORS as error:
        _log.error("%s", error)
        return 1
    except AnalysisException as error:
        # Invalid query or path. Log only the first line, since the rest is the query plan.
        _log.error("%s", str(error).strip().splitlines()[0])
        return 1
    return 0
