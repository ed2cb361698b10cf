"""Audits of report versions: staged row reconciliation and changes between revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from casemill.analytics.relations import drugs_with_names, reactions_with_names, reports
from casemill.functions.codes import decode_flag
from casemill.functions.names import normalize_reaction, normalize_substance
from casemill.operators.merge import union_all
from casemill.operators.validate import is_valid
from casemill.operators.versions import keep_latest_versions, get_valid_versions
from casemill.runtime import prepare_for_skew_join, stored
from casemill.schemas import VERSION_KEY, Staging, StarSchema

_LINEAGE_COLUMNS = ["source_file", "report_pos"]

# Used inside aggregates: a filter would be pushed below the joins and normalize every staged term.
_HAS_NAME_SQL = "(kind = 'substance' OR name <> '')"


def _get_entry_names(staging: Staging, versions: DataFrame) -> DataFrame:
    """Return each version's staged entries as ``kind`` and cleaned ``name``, plus its non-key columns."""
    passthrough_cols = [name for name in versions.columns if name not in VERSION_KEY]
    sources_by_kind = {
        "substance": (staging.drugs, normalize_substance(col("activesubstancename"))),
        "reaction": (staging.reactions, normalize_reaction(col("reactionmeddrapt"))),
    }
    return union_all(
        entries.join(versions, VERSION_KEY).select(
            *passthrough_cols, lit(kind).alias("kind"), name.alias("name")
        )
        for kind, (entries, name) in sources_by_kind.items()
    )


def find_revision_changes(staging: Staging, star: StarSchema) -> DataFrame:
    """Summarize the differences between each published report and its current staged version."""
    published_df = reports(star).toDF("id", "was_serious")
    is_serious = decode_flag(col("serious")).alias("is_serious")
    versions = get_valid_versions(staging.reports).select(
        "id", "version", *VERSION_KEY, is_serious
    )
    revisions = stored(keep_latest_versions(versions).join(published_df, "id"))
    old_names = union_all(
        df.selectExpr(
            "event_id AS id", f"'{kind}' AS kind", f"{name} AS name", "false AS is_new"
        )
        for df, kind, name in (
            (drugs_with_names(star), "substance", "active_substance"),
            (reactions_with_names(star), "reaction", "reaction_name"),
        )
    ).join(revisions.select("id"), "id", "left_semi")
    new_names = _get_entry_names(
        staging, revisions.selectExpr("id", *VERSION_KEY, "true AS is_new")
    )

    count_exprs = {
        f"{kind}s_{change}": f"int(count_if(kind = '{kind}' AND {change} AND {_HAS_NAME_SQL}))"
        for kind in ("substance", "reaction")
        for change in ("added", "removed")
    }
    changes = (
        old_names.unionByName(new_names)
        .groupBy("id", "kind", "name")
        .agg(
            F.expr("bool_and(is_new) AS added"),
            F.expr("NOT bool_or(is_new) AS removed"),
        )
        .groupBy("id")
        .agg(*[F.expr(expr).alias(name) for name, expr in count_exprs.items()])
    )
    flags = revisions.select("id", "was_serious", "is_serious")
    return flags.join(changes, "id", "left").fillna(0, list(count_exprs))


def find_stale_child_rows(staging: Staging) -> DataFrame:
    """Return the substances and reactions that appear only in superseded versions of a report.

    A load that read a report's entries from all staged versions would reintroduce these rows.
    """
    versions = stored(
        get_valid_versions(staging.reports)
        .select("id", *VERSION_KEY, "version")
        .distinct()
    )
    revised_reports = (
        versions.groupBy("id")
        .agg(F.max("version").alias("latest"), count("*").alias("versions"))
        .filter("versions > 1")
    )
    flagged_versions = versions.join(
        prepare_for_skew_join(revised_reports), "id"
    ).selectExpr("id", *VERSION_KEY, "version = latest AS is_current")
    return (
        _get_entry_names(staging, stored(flagged_versions))
        .groupBy("id", "kind", "name")
        .agg(
            F.expr(f"count_if({_HAS_NAME_SQL}) AS stale_rows"),
            F.expr("bool_or(is_current) AS still_listed"),
        )
        .filter("stale_rows > 0 AND NOT still_listed")
        .drop("still_listed")
    )


def reconcile_loads(staging: Staging) -> DataFrame:
    """Count each file's duplicate, invalid, superseded and current report rows, and its entries.

    ``orphan_rows`` counts drug and reaction rows with no report row at the same file position.
    """
    metrics = ("reports", "invalid", "current", "drugs", "reactions")

    def build_indicators(df: DataFrame, name: str) -> DataFrame:
        return df.selectExpr(
            *_LINEAGE_COLUMNS,
            *[f"{int(metric == name)} AS {metric}" for metric in metrics],
        )

    current_versions = keep_latest_versions(
        get_valid_versions(staging.reports).select("id", "version", *_LINEAGE_COLUMNS)
    )
    indicator_dfs = [
        build_indicators(staging.reports, "reports"),
        build_indicators(staging.reports.filter(~is_valid()), "invalid"),
        build_indicators(current_versions, "current"),
        build_indicators(staging.drugs, "drugs"),
        build_indicators(staging.reactions, "reactions"),
    ]
    counts_by_position = (
        union_all(indicator_dfs)
        .groupBy(_LINEAGE_COLUMNS)
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    return counts_by_position.groupBy("source_file").agg(
        F.expr("sum(reports) AS report_rows"),
        F.expr("sum(greatest(reports - 1, 0)) AS repeated_rows"),
        F.expr("count_if(invalid > 0) AS invalid_reports"),
        F.expr(
            "count_if(reports > 0 AND invalid = 0 AND current = 0) AS superseded_reports"
        ),
        F.expr("sum(current) AS current_reports"),
        F.expr("sum(drugs) AS drug_rows"),
        F.expr("sum(reactions) AS reaction_rows"),
        F.expr("sum(IF(reports = 0, drugs + reactions, 0)) AS orphan_rows"),
    )
