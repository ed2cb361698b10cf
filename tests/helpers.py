"""Test data builders and assertion helpers. All test reports, drugs and patients are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill import schemas
from casemill.jobs.cross_checks import with_shared_ctes
from casemill.schemas import StarSchema
from casemill.sources.dataset import TABLE_SCHEMAS

_DRUG_ARGUMENTS = (
    "medicinalproduct",
    "activesubstance",
    "drugcharacterization",
    "drugstartdate",
    "drugstructuredosagenumb",
)


def frame(spark, schema: StructType | str, records: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts; missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))
    )


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = result.select(*columns) if columns else result
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def report(report_id, drugs=(), reactions=(), **fields) -> dict:
    """Build a nested report from (product, substance, role, start, dose) and (term, outcome) tuples."""
    drug_entries = [dict(zip(_DRUG_ARGUMENTS, drug)) for drug in drugs]
    for entry in drug_entries:
        entry["activesubstance"] = {"activesubstancename": entry.get("activesubstance")}
    reaction_entries = [
        dict(zip(schemas.REACTION_FIELDS, reaction)) for reaction in reactions
    ]
    patient = {"drug": drug_entries, "reaction": reaction_entries}
    return {"safetyreportid": str(report_id), "patient": patient} | fields


def page(*reports: dict) -> str:
    return json.dumps({"results": reports})


def write_landing_files(folder: Path, files: dict[str, str]) -> None:
    for name, body in files.items():
        (folder / name).write_text(body, encoding="utf-8")


def make_event(report_id, **fields) -> dict:
    """Build an event fact row."""
    flags = dict.fromkeys(schemas.SERIOUSNESS_FLAGS.values(), False)
    defaults = {
        "id": report_id,
        "transmission_date": date(2025, 1, 15),
        "patient_sex": "unknown",
    }
    return flags | defaults | fields


def make_star_schema(
    spark, cases: list[tuple[dict, list[str], list[str]]]
) -> StarSchema:
    """Build a star schema from (event row, substances, reactions), with one product per substance."""
    drug_ids = {
        name: i
        for i, name in enumerate(
            sorted({s for _, substances, _ in cases for s in substances})
        )
    }
    drugs = [
        (row["id"], drug_ids[name], "suspect")
        for row, substances, _ in cases
        for name in substances
    ]
    reactions = [
        (row["id"], term, "unknown") for row, _, terms in cases for term in terms
    ]
    products = [(drug_id, f"{name} brand", name) for name, drug_id in drug_ids.items()]
    return StarSchema(
        frame(spark, schemas.EVENTS, [row for row, _, _ in cases]),
        frame(spark, schemas.DRUG_FACTS, drugs),
        frame(spark, schemas.REACTIONS, reactions),
        frame(spark, schemas.INGREDIENTS, products),
    )


@contextmanager
def losing_first_attempts(spark):
    """Force a retry of each ``mapInArrow`` task by failing its first attempt after the last batch."""
    df_class = type(spark.range(0))
    retry_count = spark.sparkContext.accumulator(0)
    original_map_in_arrow = df_class.mapInArrow

    def map_and_fail_once(df: DataFrame, func, schema) -> DataFrame:
        def run_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("The test loses this task.")
            retry_count.add(1)

        return original_map_in_arrow(df, run_attempt, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "mapInArrow", map_and_fail_once)
        yield
    assert retry_count.value > 0


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a dataset and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(with_shared_ctes(query)).to_arrow_table()


def query_duckdb_rows(data_dir: str, query: str) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in query_duckdb(data_dir, query).columns))
    )


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str) -> None:
    """Assert equality with the query result, ignoring row order and rounding floats to 9 significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return f"{value + 0:.9g}"
        return tuple(value) if isinstance(value, list) else value

    def to_multiset(table: pa.Table) -> Counter:
        return Counter(
            zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
        )

    expected = query_duckdb(data_dir, query)
    assert actual.column_names == expected.column_names
    unexpected = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, lacking {list(missing)[:3]}"
