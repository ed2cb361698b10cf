"""Base relations shared by the analyses.

A warehouse may contain duplicate rows, duplicate ids and orphaned rows, and a report may list the
same drug many times. Relations are deduplicated to one row per report, or per report and name,
before joining on the report id, so duplicate fact rows cannot cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count

from casemill.functions.names import UNKNOWN
from casemill.operators.pairs import generate_cross_pairs
from casemill.schemas import StarSchema


def report_rows(star: StarSchema) -> DataFrame:
    """Return event rows with a non-null ``id``, renamed to ``event_id``."""
    return star.events.filter("id IS NOT NULL").withColumnRenamed("id", "event_id")


def reports(star: StarSchema, flags: tuple[str, ...] = ("serious",)) -> DataFrame:
    """Return one row per report, with each of ``flags`` set if it is set on any of its rows."""
    return (
        report_rows(star).groupBy("event_id").agg(*[bool_or(f).alias(f) for f in flags])
    )


def serious_reports(star: StarSchema) -> DataFrame:
    """Return the ``event_id`` of every report marked ``serious``, ignoring the six detail flags."""
    return report_rows(star).filter("serious").select("event_id").distinct()


def drugs_with_names(star: StarSchema, known_only: bool = False) -> DataFrame:
    """Inner join the drug fact to its dimension to add product and substance names."""
    drug_dim = star.ingredients.withColumnRenamed("id", "drug_id")
    if known_only:
        drug_dim = drug_dim.filter(col("active_substance") != UNKNOWN)
    return star.drugs.join(drug_dim, "drug_id")


def substance_mentions(star: StarSchema, known_only: bool = False) -> DataFrame:
    """Return distinct ``(event_id, active_substance)`` rows for all roles, including orphans."""
    drugs = drugs_with_names(star, known_only).filter("event_id IS NOT NULL")
    return drugs.select("event_id", "active_substance").distinct()


def report_substances(star: StarSchema, known_only: bool = False) -> DataFrame:
    """Return substance mentions with their report's ``serious`` flag, excluding orphans."""
    return substance_mentions(star, known_only).join(reports(star), "event_id")


def reports_with_substance(star: StarSchema, substance: str) -> DataFrame:
    """Return the ``event_id`` of every report that mentions ``substance``."""
    return (
        substance_mentions(star)
        .filter(col("active_substance") == substance)
        .select("event_id")
    )


def reactions_with_names(star: StarSchema) -> DataFrame:
    """Return reaction fact rows with a non-null report id and a non-empty name."""
    return star.reactions.filter("event_id IS NOT NULL AND reaction_name <> ''")


def reaction_mentions(star: StarSchema) -> DataFrame:
    """Return distinct ``(event_id, reaction_name)`` rows, including orphans."""
    return reactions_with_names(star).select("event_id", "reaction_name").distinct()


def substance_reaction_pairs(substances: DataFrame, reactions: DataFrame) -> DataFrame:
    """Pair every substance mention with every reaction mention in the same report."""
    return generate_cross_pairs(
        substances.select("event_id", "active_substance"), reactions, "event_id"
    )


def count_by(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Count rows grouped by ``keys``, naming the result column ``count_col``."""
    return df.groupBy(keys).agg(count("*").alias(count_col))
