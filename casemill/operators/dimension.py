"""The insert-only drug dimension: one stable surrogate key per product and substance pair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from casemill.operators.numbering import add_row_numbers
from casemill.runtime import prevent_broadcast
from casemill.schemas import DRUG_FACTS, DRUG_NAME_COLUMNS


def build_new_ingredients(drugs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build rows for the name pairs in cleaned ``drugs`` that are missing from the dimension.

    Ids are assigned in name order, starting after the current maximum id.
    """
    new_names = (
        drugs.select(DRUG_NAME_COLUMNS)
        .distinct()
        .join(prevent_broadcast(dimension), DRUG_NAME_COLUMNS, "left_anti")
    )
    numbered = add_row_numbers(new_names, DRUG_NAME_COLUMNS, "place", start=1)
    max_id = dimension.selectExpr("coalesce(max(id), 0)").scalar()
    return numbered.select((max_id + col("place")).alias("id"), *DRUG_NAME_COLUMNS)


def build_drug_facts(drugs: DataFrame, dimension: DataFrame) -> DataFrame:
    """Replace the names in cleaned drug rows with the surrogate key ``drug_id``.

    There is no broadcast hint because names are free text and the dimension is unbounded. Spark
    broadcasts it while it is small, and otherwise splits the skewed partitions of common drugs.
    """
    drug_lookup = dimension.selectExpr("id AS drug_id", *DRUG_NAME_COLUMNS)
    return drugs.join(drug_lookup, DRUG_NAME_COLUMNS, "left").selectExpr(
        *DRUG_FACTS.names
    )
