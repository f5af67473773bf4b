"""DuckDB reference queries for jobs, written for clarity rather than scale.

Each query is stored as ``sql/<job name>.sql`` next to the job's module and reads the tables of a data
directory as views. The tests compare each job's output with that of its reference query.
"""

from collections.abc import Callable
from importlib.resources import files


def plain_sql(job: Callable) -> str:
    """Return the reference query for ``job``, prefixed with the shared SQL definitions."""
    shared_sql = (files("runlens.plans") / "sql" / "shared_definitions.sql").read_text(
        encoding="utf-8"
    )
    package = job.__module__.rpartition(".")[0]
    query = (files(package) / "sql" / f"{job.__name__}.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
