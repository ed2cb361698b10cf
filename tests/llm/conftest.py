import pytest


@pytest.fixture
def folder_of(tmp_path_factory):
    """Return a function that writes tables to a new directory in the layout the built-in jobs expect."""

    def write_tables(**tables) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    return write_tables


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join uses the same strategy as on large tables."""
    monkeypatch.setattr("casemill.llm.rows.BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
