"""Reference definitions of each job's output in plain DuckDB SQL, not intended to scale.

The files live in the ``sql`` directories next to the jobs, and the tests compare each job with its definition. A
``-- uses: a, b`` line declares dependencies on other definitions, which are read as tables.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def list_definition_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def build_definition_sql(name: str) -> str:
    """Build the named definition as a single SQL statement over the input tables."""
    return with_dependencies(list_definition_files()[name].read_text())


def with_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    files, resolved = list_definition_files(), {}

    def resolve_dependencies(sql: str) -> None:
        dep_lists = (
            line.removeprefix(_DEPENDENCY_PREFIX)
            for line in sql.splitlines()
            if line.startswith(_DEPENDENCY_PREFIX)
        )
        for name in (name.strip() for names in dep_lists for name in names.split(",")):
            if name not in resolved:
                dep_sql = files[name].read_text()
                resolve_dependencies(dep_sql)
                resolved[name] = dep_sql

    resolve_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in resolved.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if resolved else statement
