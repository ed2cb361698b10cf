"""Test the CLI end to end, from feed ingestion to query results."""

import pytest

from casemill import schemas
from casemill.cli import main
from casemill.sources.warehouse import STAR_TABLES
from tests.helpers import (
    make_event,
    frame,
    write_landing_files,
    page,
    report,
    rows,
    make_star_schema,
)


def test_warehouse_commands_end_to_end(spark, tmp_path, landing_dir, capsys, caplog):
    drugs = [("Zol", "Zolamide"), ("Kor", "Korvane")]
    feed = [
        report(
            1, drugs, [("Itch",)], transmissiondate="20240105", serious="1", feed_seq=1
        )
    ]
    frame(spark, schemas.FEED, feed).write.parquet(str(tmp_path / "feed"))
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    landing_args = ["--landing", str(landing_dir)]

    assert (
        main(["run", "--feed", str(tmp_path / "feed"), *landing_args, *warehouse_args])
        == 0
    )
    assert main(["check", *warehouse_args]) == 0
    assert main(["sql", "SELECT * FROM gold.dim_drug_ingredient", *warehouse_args]) == 0
    assert "zolamide" in capsys.readouterr().out
    assert main(["sql", "SELECT nothing FROM gold.fact_event", *warehouse_args]) == 1

    output_path = str(tmp_path / "partners")
    report_args = ["--substance", "korvane", "--output", output_path]
    assert main(["report", "substance_partners", *report_args, *warehouse_args]) == 0
    assert rows(spark.read.parquet(output_path)) == [("korvane", "zolamide", 1, 1, 1)]

    write_landing_files(
        landing_dir, {"2024-01-06_0.json": page(report(2), report("two"))}
    )
    assert main(["load", "--strict", *landing_args, *warehouse_args]) == 1
    assert "report 1 of 2024-01-06_0.json" in caplog.text
    assert main(["load", *landing_args, *warehouse_args]) == 0
    assert main(["check", *warehouse_args]) == 1
    assert "1 of 16 data tests failed" in caplog.text

    assert main(["refresh", "--from-substances", "amide$", *warehouse_args]) == 0
    assert main(["repair", *warehouse_args]) == 0
    assert main(["compact", *warehouse_args]) == 0
    ingredient_dim = spark.read.parquet(
        str(tmp_path / "warehouse/gold/dim_drug_ingredient")
    )
    substances = rows(ingredient_dim, "id", "active_substance")
    assert substances == [(1, "korvane"), (2, "zolamide"), (3, "zol")]


def test_adopt_imports_export_with_narrower_types(spark, tmp_path, warehouse):
    star = make_star_schema(spark, [(make_event(7), ["zolamide"], ["itch"])])
    exported = star._replace(
        events=star.events.withColumn("id", star.events["id"].cast("int"))
    )
    for table, df in zip(STAR_TABLES, exported):
        df.write.parquet(str(tmp_path / f"{table.name}.parquet"))
    command = ["adopt", "--export", str(tmp_path), "--warehouse", warehouse.folder.uri]

    assert main([*command, "--cursor", "2024-01-05_0.json"]) == 0
    assert list(map(rows, warehouse.star())) == list(map(rows, star))
    assert warehouse.progress().cursor == "2024-01-05_0.json"
    assert main(command) == 1


def test_audit_reports_missing_page(spark, landing_dir, capsys):
    write_landing_files(landing_dir, {"2024-01-05_1.json": page()})
    assert main(["audit", "page_gaps", "--landing", str(landing_dir)]) == 0
    assert "|2024-01-05|   0|missing|" in capsys.readouterr().out


def test_commands_fail_on_missing_directories(spark, tmp_path):
    missing_dir = str(tmp_path / "absent")
    assert main(["check", "--warehouse", missing_dir]) == 1
    assert main(["load", "--landing", missing_dir, "--warehouse", missing_dir]) == 1


def test_rejects_zero_batch_size(capsys):
    with pytest.raises(SystemExit):
        main(["load", "--landing", "a", "--warehouse", "b", "--batch-size", "0"])
    assert "--batch-size" in capsys.readouterr().err
