"""Signal detection for substance-reaction pairs. Signals show association, not causation."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    when,
)

from casemill.analytics.relations import (
    count_by,
    substance_reaction_pairs,
    reactions_with_names,
    reaction_mentions,
    report_rows,
    report_substances,
    substance_mentions,
)
from casemill.functions.measures import age_in_years, month_of
from casemill.operators.pairs import generate_pairs_within_groups
from casemill.operators.ranking import DEFAULT_TOP_K, top_k_per_group
from casemill.runtime import stored
from casemill.schemas import StarSchema

PAIR_KEYS = ["active_substance", "reaction_name"]

# Reporting odds ratio from cells a to d, and the lower bound of its 95% confidence interval.
_ROR = "IF(least(b, c, d) > 0, double(a) * d / (double(b) * c), NULL)"
_ROR_LOWER = (
    f"IF(least(b, c, d) > 0, {_ROR} * exp(-1.96D * sqrt(1/a + 1/b + 1/c + 1/d)), NULL)"
)

_CONTINGENCY_CELLS = (
    "a",
    "with_substance - a AS b",
    "with_reaction - a AS c",
    "population - with_substance - with_reaction + a AS d",
)


class _Cohort(NamedTuple):
    """Reports with at least one known substance and one reaction, along with their mentions."""

    reports: DataFrame
    substances: DataFrame
    reactions: DataFrame

    @classmethod
    def of(cls, star: StarSchema) -> "_Cohort":
        substances = stored(
            substance_mentions(star, known_only=True)
            .join(report_rows(star).select("event_id").distinct(), "event_id")
            .join(reactions_with_names(star).select("event_id").distinct(), "event_id")
        )
        reports = substances.select("event_id").distinct()
        return cls(
            reports, substances, reaction_mentions(star).join(reports, "event_id")
        )

    def counts(self, groups: DataFrame | None = None) -> list[DataFrame]:
        """Count reports per substance-reaction pair, per substance, per reaction and overall.

        ``groups`` has one row per ``event_id``; its other columns are added to the grouping keys.
        """
        group_cols = [] if groups is None else groups.drop("event_id").columns
        count_specs = (
            (substance_reaction_pairs(self.substances, self.reactions), PAIR_KEYS, "a"),
            (self.substances, ["active_substance"], "with_substance"),
            (self.reactions, ["reaction_name"], "with_reaction"),
            (self.reports, [], "population"),
        )
        return [
            count_by(
                df.join(groups, "event_id") if group_cols else df,
                keys + group_cols,
                count_col,
            )
            for df, keys, count_col in count_specs
        ]


def top_reactions_per_substance(star: StarSchema, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each substance's ``k`` most frequent reactions and their share of its reports."""
    substances = report_substances(star)
    counts = count_by(
        substance_reaction_pairs(substances, reaction_mentions(star)),
        PAIR_KEYS,
        "reports",
    )
    return (
        top_k_per_group(
            counts, "active_substance", "reports", "reaction_name", "reaction_rank", k
        )
        .join(count_by(substances, ["active_substance"], "total"), "active_substance")
        .selectExpr(*PAIR_KEYS, "reaction_rank", "reports", "reports / total AS share")
    )


def contingency_tables(star: StarSchema) -> DataFrame:
    """Build a 2x2 contingency table for every co-reported known substance and reaction.

    Of the reports with at least one known substance and one reaction, ``a`` have both, ``b`` only
    the substance, ``c`` only the reaction and ``d`` neither.
    """
    return contingency_cells(*_Cohort.of(star).counts())


def contingency_cells(
    pair_counts: DataFrame,
    substance_counts: DataFrame,
    reaction_counts: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Derive cells from ``a``, ``with_substance``, ``with_reaction`` and scalar ``population``."""
    return (
        pair_counts.join(substance_counts, "active_substance")
        .join(reaction_counts, "reaction_name")
        .withColumn("population", population.scalar())
        .selectExpr(*PAIR_KEYS, *_CONTINGENCY_CELLS)
    )


def with_odds_ratio(cells: DataFrame) -> DataFrame:
    """Add ``ror`` and ``ror_lower``, which are null where a cell count is zero."""
    return cells.selectExpr("*", f"{_ROR} AS ror", f"{_ROR_LOWER} AS ror_lower")


def disproportionality_signals(star: StarSchema, min_reports: int = 3) -> DataFrame:
    """Compare how often a reaction is reported with a substance versus with all other drugs.

    ``prr`` is the proportional reporting ratio, ``ror`` the reporting odds ratio and ``ror_lower``
    the lower bound of its 95% confidence interval. Each is null if a zero cell makes it undefined.
    """
    frequent_pairs = contingency_tables(star).filter(col("a") >= min_reports)
    prr = "IF(c > 0, (a / (a + b)) / (c / (c + d)), NULL) AS prr"
    return with_odds_ratio(frequent_pairs.selectExpr("*", prr))


def signal_onsets(star: StarSchema, min_reports: int = 3) -> DataFrame:
    """Find the first month in which each substance-reaction pair qualified as a signal.

    Each month is evaluated as of month end, using only reports first transmitted by then to avoid
    look-ahead bias. A signal needs at least ``min_reports`` reports and an odds ratio whose
    confidence interval lies above 1. Other reports also affect that ratio, so a pair is evaluated
    even in months when it has no new reports.
    """
    first_month = month_of(F.min("transmission_date")).alias("month")
    report_months = stored(
        report_rows(star).groupBy("event_id").agg(first_month).dropna()
    )
    # All windows here run over monthly aggregates, so each partition has at most one row per month.
    step = row_number().over(Window.orderBy("month"))
    months = stored(report_months.select("month").distinct().withColumn("step", step))
    end_step = months.count() + 1

    def accumulate_counts(counts: DataFrame, min_count: int = 1) -> DataFrame:
        """Return running totals of at least ``min_count``, forward-filled to every later step."""
        *keys, _, count_col = counts.columns
        step_window = Window.partitionBy(keys).orderBy("step")
        totals = counts.withColumns(
            {
                count_col: F.sum(count_col).over(step_window),
                "until": lead("step", 1, end_step).over(step_window) - 1,
            }
        )
        filled_steps = explode(sequence("step", "until")).alias("step")
        return totals.filter(col(count_col) >= min_count).select(
            *keys, count_col, filled_steps
        )

    report_steps = report_months.join(months, "month").select("event_id", "step")
    pair_counts, substance_counts, reaction_counts, population = _Cohort.of(
        star
    ).counts(report_steps)
    cells = (
        accumulate_counts(pair_counts, min_reports)
        .join(
            accumulate_counts(substance_counts, min_reports),
            ["active_substance", "step"],
        )
        .join(
            accumulate_counts(reaction_counts, min_reports), ["reaction_name", "step"]
        )
        .join(accumulate_counts(population).join(months, "step"), "step")
        .selectExpr(*PAIR_KEYS, "month", *_CONTINGENCY_CELLS)
    )
    return (
        with_odds_ratio(cells)
        .filter("ror_lower > 1")
        .groupBy(PAIR_KEYS)
        .agg(expr("min(struct(month, a AS reports, ror_lower)) AS onset"))
        .select(*PAIR_KEYS, "onset.*")
    )


def adjusted_signals(star: StarSchema, min_reports: int = 3) -> DataFrame:
    """Compute odds ratios, crude and adjusted for sex and age group (Mantel and Haenszel, 1959).

    Stratifying controls for confounding: a drug and a reaction that are both common in the elderly
    can co-occur without being related. Either ratio is null if its denominator is 0.
    """
    age_years = F.min(
        age_in_years(col("patient_onset_age"), col("patient_onset_age_unit"))
    )
    age_group = (
        when(age_years < 18, "child")
        .when(age_years < 65, "adult")
        .when(age_years >= 65, "elderly")
    )
    stratum = concat_ws(" ", F.min("patient_sex"), age_group).alias("stratum")
    strata = stored(report_rows(star).groupBy("event_id").agg(stratum))
    pair_counts, substance_counts, reaction_counts, population = _Cohort.of(
        star
    ).counts(strata)
    pair_counts = stored(pair_counts)
    pair_totals = pair_counts.groupBy(PAIR_KEYS).agg(F.sum("a").alias("reports"))
    reaction_totals = reaction_counts.groupBy("reaction_name").agg(
        expr("sum(with_reaction) AS total")
    )

    # Strata without the substance contribute nothing, but those lacking only the pair must be kept.
    stratum_cells = (
        pair_totals.filter(col("reports") >= min_reports)
        .join(substance_counts, "active_substance")
        .join(population, "stratum")
        .join(reaction_counts, ["reaction_name", "stratum"], "left")
        .join(pair_counts, [*PAIR_KEYS, "stratum"], "left")
        .fillna(0, ["a", "with_reaction"])
        .selectExpr(*PAIR_KEYS, *_CONTINGENCY_CELLS, "with_substance", "population")
    )
    return (
        stratum_cells.groupBy(PAIR_KEYS)
        .agg(
            expr("sum(a) AS a"),
            expr("sum(with_substance) AS with_substance"),
            expr(
                "try_divide(sum(a / population * d), sum(b / population * c)) AS adjusted_ror"
            ),
        )
        .join(
            reaction_totals.withColumnRenamed("total", "with_reaction"), "reaction_name"
        )
        .withColumn("population", population.selectExpr("sum(population)").scalar())
        .selectExpr(*PAIR_KEYS, *_CONTINGENCY_CELLS, "adjusted_ror")
        .selectExpr(
            *PAIR_KEYS,
            "a AS reports",
            "try_divide(double(a) * d, double(b) * c) AS crude_ror",
            "adjusted_ror",
        )
    )


def pair_reaction_signals(star: StarSchema, min_reports: int = 3) -> DataFrame:
    """Compare a reaction's rate for two known substances together and for each without the other.

    Two substances can share ``min_reports`` reports of a reaction only if each has at least that
    many. Rarer substance-reaction pairs are pruned before pairing, without affecting the result.
    """
    has_min_reports = col("reports") >= min_reports
    substances = stored(report_substances(star, known_only=True).drop("serious"))
    substance_reactions = substance_reaction_pairs(substances, reaction_mentions(star))
    single_counts = stored(
        count_by(substance_reactions, PAIR_KEYS, "reports")
        .filter(has_min_reports)
        .join(count_by(substances, ["active_substance"], "total"), "active_substance")
    )

    def count_frequent_pairs(mentions: DataFrame, group_cols: list[str]) -> DataFrame:
        pairs = generate_pairs_within_groups(
            mentions, ["event_id", *group_cols], "active_substance"
        )
        drug_pairs = pairs.withColumnsRenamed({"lesser": "drug_a", "greater": "drug_b"})
        return count_by(
            drug_pairs, ["drug_a", "drug_b", *group_cols], "reports"
        ).filter(has_min_reports)

    def select_single_counts(suffix: str) -> DataFrame:
        return single_counts.selectExpr(
            f"active_substance AS drug_{suffix}",
            "reaction_name",
            f"reports AS reports_{suffix}",
            f"total AS total_{suffix}",
        )

    pair_reaction_counts = count_frequent_pairs(
        substance_reactions.join(single_counts, PAIR_KEYS, "left_semi"),
        ["reaction_name"],
    )
    pair_counts = count_frequent_pairs(
        substances.join(single_counts, "active_substance", "left_semi"), []
    )
    return (
        pair_reaction_counts.join(
            pair_counts.withColumnRenamed("reports", "pair_reports"),
            ["drug_a", "drug_b"],
        )
        .join(select_single_counts("a"), ["drug_a", "reaction_name"])
        .join(select_single_counts("b"), ["drug_b", "reaction_name"])
        .selectExpr(
            "drug_a",
            "drug_b",
            "reaction_name",
            "reports",
            "pair_reports",
            "reports / pair_reports AS pair_rate",
            "try_divide(reports_a - reports, total_a - pair_reports) AS rate_a",
            "try_divide(reports_b - reports, total_b - pair_reports) AS rate_b",
        )
    )
