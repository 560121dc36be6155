"""Reference implementations of selected jobs in DuckDB SQL, over views named after the input tables.

The queries favour clarity over speed. They document the jobs, and the tests compare job output against them.
"""

from importlib.resources import files

_SHARED_DEFINITIONS_NAME = "shared_definitions"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    stems = {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    return sorted(stems - {_SHARED_DEFINITIONS_NAME})


def build_statement(name: str) -> str:
    """Build the full SQL statement for the named job, including the shared CTEs."""
    sql_dir = files(__name__)
    shared_ctes, query = (
        sql_dir.joinpath(f"{stem}.sql").read_text()
        for stem in (_SHARED_DEFINITIONS_NAME, name)
    )
    return f"WITH\n{shared_ctes}\nSELECT * FROM (\n{query})"
