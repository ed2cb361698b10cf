"""Query plan tests that simulate scale: auto-broadcast is off and one key has a third of the rows."""

import pytest
from pyspark.sql import DataFrame

from casemill import schemas
from casemill.analytics import duplicates, volume
from casemill.operators.dimension import build_drug_facts
from casemill.operators.merge import upsert
from casemill.operators.versions import filter_entries_by_version, newer_versions
from casemill.quality.checks import build_quality_report
from casemill.runtime import stored
from casemill.schemas import StarSchema
from casemill.sources import warehouse as tables
from casemill.sources.dataset import Dataset

NUM_ROWS = 30_000
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 0, id)"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # AQE splits a skewed partition by map task, so tables must keep multiple files.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def final_plan(capsys):
    def execute_and_explain(df: DataFrame) -> str:
        df.toArrow()
        df.explain("formatted")
        return capsys.readouterr().out

    return execute_and_explain


@pytest.fixture
def table(spark):
    """Build DataFrames from SQL expressions over the row number ``id``; other columns are null."""

    def build_df(schema, **column_exprs: str) -> DataFrame:
        column_types = {field.name: field.dataType.simpleString() for field in schema}
        select_exprs = [
            f"CAST({column_exprs.get(name, 'NULL')} AS {column_types[name]}) AS {name}"
            for name in column_types
        ]
        return spark.range(0, NUM_ROWS, numPartitions=8).selectExpr(*select_exprs)

    return build_df


def test_child_row_replacement_uses_skew_join(
    warehouse, table, final_plan, monkeypatch
):
    fact_table = warehouse[tables.REACTION_FACT]
    merged_dfs = []
    reactions_df = table(
        schemas.REACTIONS, event_id=SKEWED_KEY_EXPR, reaction_name="md5(string(id))"
    )
    fact_table.append(reactions_df)
    monkeypatch.setattr(fact_table, "overwrite", lambda df, _: merged_dfs.append(df))
    fact_table.replace(
        table(schemas.REACTIONS, event_id="id").select("event_id"), reactions_df, [0]
    )
    assert "skew=true" in final_plan(*merged_dfs)


def test_upsert_uses_skew_join(table, final_plan):
    staged_df = table(
        schemas.STAGED_REACTIONS,
        safetyreportid=SKEWED_KEY_EXPR,
        source_file="md5(string(id))",
    )
    assert "skew=true" in final_plan(upsert(staged_df, staged_df, ["safetyreportid"]))


def test_filter_entries_by_version_uses_skew_join(table, final_plan):
    position_exprs = {"source_file": "'2024-01-01_0.json'", "report_pos": "0"}
    entries_df = table(
        schemas.STAGED_REACTIONS,
        safetyreportid=SKEWED_KEY_EXPR,
        reactionmeddrapt="md5(string(id))",
        **position_exprs,
    )
    versions_df = table(schemas.STAGED_REPORTS, safetyreportid="id", **position_exprs)
    assert "skew=true" in final_plan(filter_entries_by_version(entries_df, versions_df))


def test_drug_dimension_lookup_uses_skew_join(table, final_plan):
    drugs_df = table(
        schemas.CLEANED_DRUGS,
        event_id="xxhash64(id)",
        medicinal_product=SKEWED_KEY_EXPR,
        active_substance="1",
    )
    dimension_df = table(
        schemas.INGREDIENTS, id="id", medicinal_product="id", active_substance="1"
    )
    assert "skew=true" in final_plan(build_drug_facts(drugs_df, dimension_df))


def test_duplicate_case_grouping_uses_skew_join(table, final_plan):
    patient_exprs = {
        "patient_sex": "'male'",
        "patient_onset_age": SKEWED_KEY_EXPR,
        "patient_onset_age_unit": "'day'",
    }
    star = StarSchema(
        table(
            schemas.EVENTS,
            id="xxhash64(id)",
            receive_date="'2024-01-01'",
            **patient_exprs,
        ),
        table(schemas.DRUG_FACTS, event_id="xxhash64(id)", drug_id="1"),
        table(schemas.REACTIONS, event_id="xxhash64(id)", reaction_name="'itch'"),
        table(schemas.INGREDIENTS, id="id", active_substance="'zolamide'"),
    )
    groups_df = duplicates.duplicate_case_groups(star)
    assert "skew=true" in final_plan(groups_df)
    assert groups_df.count() == NUM_ROWS // 3


def test_newer_versions_uses_predicate_pushdown(table, final_plan):
    version_exprs = {
        "safetyreportid": "id",
        "source_file": "'2024-01-01_0.json'",
        "report_pos": "id",
    }
    published_df = stored(table(schemas.REPORT_VERSIONS, id="id", **version_exprs))
    incoming_df = stored(table(schemas.STAGED_REPORTS, **version_exprs))
    plan = final_plan(newer_versions(incoming_df, published_df))
    assert "GreaterThanOrEqual(source_file," in plan


def test_quality_checks_scan_drug_fact_only_twice(spark, medium_data, capsys):
    build_quality_report(Dataset(spark, medium_data).star()).explain("formatted")
    assert capsys.readouterr().out.count("history_drugs.parquet") == 2


def test_file_listing_runs_on_executors(landing, final_plan):
    assert "LocalTableScan" not in final_plan(landing.listing())


def test_top_substances_prunes_unused_columns(spark, medium_data, final_plan):
    plan = final_plan(volume.top_substances(Dataset(spark, medium_data).star()))
    assert {line for line in plan.splitlines() if line.startswith("ReadSchema")} == {
        "ReadSchema: struct<id:bigint,serious:boolean>",
        "ReadSchema: struct<event_id:bigint,drug_id:bigint>",
        "ReadSchema: struct<id:bigint,active_substance:string>",
    }
