"""DuckDB reference queries that compute each job's expected result independently of Spark.

``sql/<job>.sql`` reads a dataset's tables as views with the same names. Its first line can list
shared CTEs from ``sql/shared``, for example ``-- with: reports, mentions``.
"""

from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
_WITH_DIRECTIVE = "-- with:"


def cross_check_sql(folder: Path = _SQL_FOLDER) -> dict[str, str]:
    """Load each ``.sql`` file in the folder as a self-contained query, keyed by job name."""
    paths = sorted(folder.glob("*.sql"))
    return {path.stem: with_shared_ctes(path.read_text("utf-8")) for path in paths}


def shared_sql(name: str) -> str:
    """Read the SQL for a shared CTE."""
    return (_SQL_FOLDER / "shared" / f"{name}.sql").read_text("utf-8")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs listed on the query's first line."""
    ctes: dict[str, str] = {}
    body = _extract_shared_ctes(query, ctes)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})" if ctes else body


def _extract_shared_ctes(query: str, ctes: dict[str, str]) -> str:
    """Return the query body and add its required CTEs to ``ctes`` in dependency order."""
    if not query.startswith(_WITH_DIRECTIVE):
        return query
    header, body = query.split("\n", 1)
    for name in header.removeprefix(_WITH_DIRECTIVE).replace(",", " ").split():
        if name not in ctes:
            ctes[name] = _extract_shared_ctes(shared_sql(name), ctes)
    return body
