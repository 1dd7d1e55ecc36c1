"""Ready-to-run jobs, each a function of ``(spark, tables_dir)``.

Some jobs have a reference formulation in plain SQL (``<job>.sql`` beside
the modules), written for DuckDB over the same exports registered as views
under their relation names. The test suite runs both and compares results.
A first line ``-- Builds on: <job>, ...`` lets the SQL use the results of those
jobs' SQL as tables.
"""

from __future__ import annotations

from importlib import resources


BUILDS_ON = "-- Builds on: "


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    sql = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if not sql.startswith(BUILDS_ON):
        return sql
    first, _, rest = sql.partition("\n")
    used = ",\n".join(f"{job} AS (\n{reference_sql(job)}\n)" for job in first.removeprefix(BUILDS_ON).split(", "))
    return f"WITH {used}\nSELECT * FROM (\n{rest}\n)"


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference SQL formulation."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
