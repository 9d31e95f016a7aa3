"""Reference DuckDB SQL that defines each job's expected output from the input tables.

The statements favour clarity over speed and are never used to produce results: the tests compare
the Spark jobs with them. A statement may use any view defined in `shared/` by its file name.
"""

import re
from importlib.resources import files


def _load_statements(*subfolder: str) -> dict[str, str]:
    entries = files(__name__).joinpath(*subfolder).iterdir()
    return {
        e.name[:-4]: e.read_text("utf-8") for e in entries if e.name.endswith(".sql")
    }


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    return sorted(_load_statements())


def get_job_sql(job: str) -> str:
    """Return the self-contained reference query for `job`."""
    return inline_views(_load_statements()[job])


def inline_views(query: str) -> str:
    """Return `query` with the shared views it depends on inlined as CTEs."""
    shared_views = _load_statements("shared")
    ctes = {}

    def include_views(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_views and name not in ctes:
                include_views(shared_views[name])
                ctes[name] = f"{name} AS (\n{shared_views[name]})"

    include_views(query)
    definitions = ",\n".join([*ctes.values(), f"result AS (\n{query})"])
    return f"WITH {definitions}\nSELECT * FROM result"
