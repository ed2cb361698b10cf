"""Raise and withdraw signal alerts from a stream of reports and their revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when
from pyspark.sql.types import StructType

from casemill.analytics.signals import PAIR_KEYS, contingency_cells, with_odds_ratio
from casemill.sources.folder import Folder
from casemill.sources.partitioned import PartitionedTable, Partitioning
from casemill.streaming.counts import WILDCARD, PAIRING_COUNTS
from casemill.streaming.tables import RunningCounts

RAISED, WITHDRAWN = "raised", "withdrawn"

_LOG_SCHEMA = (
    "increment long, active_substance string, reaction_name string, action string"
)
_BY_HUNDRED_INCREMENTS = Partitioning("hundred", "increment DIV 100")


class SignalAlerts:
    """Signal alerts for a stream of nested reports, with counts and ``log`` stored in ``folder``.

    A substance-reaction pair is a signal while it occurs in at least ``min_reports`` reports and
    the lower confidence bound of its reporting odds ratio exceeds ``min_ror_lower``. All pairs are
    re-evaluated after every micro-batch, since reports of other drugs also affect a pair's ratio.
    """

    def __init__(
        self,
        feed: DataFrame,
        folder: Folder,
        min_reports: int = 3,
        min_ror_lower: float = 1.0,
    ):
        schema = StructType.fromDDL(_LOG_SCHEMA)
        self.log = PartitionedTable(
            folder.child("alerts"), schema, _BY_HUNDRED_INCREMENTS
        )
        self._counts = RunningCounts(feed, PAIRING_COUNTS, folder)
        self._is_signal = (col("a") >= min_reports) & (col("ror_lower") > min_ror_lower)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the active alerts with their statistics.

        ``raised_in`` is the 1-based number of the micro-batch that last raised the alert.
        """
        self._counts.catch_up(
            after_each=lambda batch_id: self._log_changes(batch_id + 1)
        )
        return self._figures().join(_get_active_alerts(self.log.read()), PAIR_KEYS)

    def _figures(self) -> DataFrame:
        counts_df = self._counts.current()

        def select_counts(alias: str, *group_keys: str) -> DataFrame:
            predicates = [
                f"{key} {'<>' if key in group_keys else '='} '{WILDCARD}'"
                for key in PAIR_KEYS
            ]
            return counts_df.filter(" AND ".join(predicates)).select(
                *group_keys, col("reports").alias(alias)
            )

        return with_odds_ratio(
            contingency_cells(
                select_counts("a", *PAIR_KEYS),
                select_counts("with_substance", "active_substance"),
                select_counts("with_reaction", "reaction_name"),
                select_counts("population"),
            )
        )

    def _log_changes(self, batch_number: int) -> None:
        """Log a micro-batch's alert changes, overwriting any entries from a previous attempt."""
        is_prior_batch = col("increment") < batch_number
        signals_df = self._figures().filter(self._is_signal)
        action = when(isnull("raised_in"), RAISED).when(isnull("a"), WITHDRAWN)
        changes_df = (
            signals_df.join(
                _get_active_alerts(self.log.read().filter(is_prior_batch)),
                PAIR_KEYS,
                "full",
            )
            .select(
                expr(f"{batch_number}L AS increment"),
                *PAIR_KEYS,
                action.alias("action"),
            )
            .filter("action IS NOT NULL")
        )
        partitions = [batch_number // 100]
        self.log.overwrite(
            self.log.read(partitions).filter(is_prior_batch).unionByName(changes_df),
            partitions,
        )


def _get_active_alerts(log_df: DataFrame) -> DataFrame:
    latest_df = log_df.groupBy(PAIR_KEYS).agg(
        F.max("increment").alias("last"),
        F.max(when(col("action") == RAISED, col("increment"))).alias("raised_in"),
    )
    return latest_df.filter("raised_in = last").drop("last")
