"""Tests for the corpus jobs CLI."""

import pytest
from pyspark.errors import AnalysisException

from casemill.llm.cli import main
from casemill.llm.warc import restore_pages
from casemill.sources.folder import Folder
from tests.helpers import frame, rows


def test_help_lists_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert (
        "jaccard_components Each document's class under links of 90% Jaccard"
        in help_text
    )


def test_job_writes_to_given_paths_without_overwriting(spark, folder_of, tmp_path):
    records = [(1, "http://a.test/", "<p>"), (2, "http://b.test/", "<p>")]
    data_dir = folder_of(
        pages=frame(spark, "page_id long, url string, html string", records)
    )
    output = str(tmp_path / "result")
    archive = str(tmp_path / "archive")
    command = ["archived_pages", "--data", data_dir, "--output", output]
    main([*command, "--work-dir", archive])
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)
    assert rows(spark.read.parquet(output), "page_id", "refers_to") == [
        (1, None),
        (2, 1),
    ]
    assert rows(restore_pages(Folder(spark, archive))) == records
