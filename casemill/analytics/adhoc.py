"""Ad hoc SQL on the star schema."""

from pyspark.sql import DataFrame

from casemill.schemas import StarSchema
from casemill.sources.warehouse import STAR_TABLES

SUBSTANCE_ROLE_ROLLUP = """
WITH reports AS (
    SELECT id, bool_or(serious) AS serious FROM fact_event GROUP BY id
),
entries AS (
    SELECT DISTINCT event_id, drug_id, drug_role FROM fact_event_drug
)
SELECT
    CASE grouping_id() WHEN 0 THEN 'role' WHEN 1 THEN 'substance' ELSE 'all' END AS grain,
    active_substance,
    drug_role,
    count(DISTINCT event_id) AS reports,
    count(DISTINCT event_id) FILTER (WHERE serious) AS serious_reports,
    count(DISTINCT medicinal_product) AS products
FROM entries
JOIN reports ON reports.id = event_id
JOIN dim_drug_ingredient ON dim_drug_ingredient.id = drug_id
GROUP BY ROLLUP (active_substance, drug_role)
HAVING count(DISTINCT event_id) > 0
"""


def register_views(star: StarSchema) -> None:
    """Register the four tables as temporary views under their warehouse names, e.g. ``fact_event``.

    They are also registered as global temporary views, whose namespace is ``gold`` in a session
    created by :func:`casemill.runtime.build_session`.
    """
    for table, df in zip(STAR_TABLES, star, strict=True):
        df.createOrReplaceTempView(table.name)
        df.createOrReplaceGlobalTempView(table.name)


def run_sql(star: StarSchema, query: str) -> DataFrame:
    """Run a Spark SQL query against the star schema."""
    register_views(star)
    return star.events.sparkSession.sql(query)


def substance_role_rollup(star: StarSchema) -> DataFrame:
    """Count distinct reports and products per substance and role, with subtotals and a total."""
    return run_sql(star, SUBSTANCE_ROLE_ROLLUP)
