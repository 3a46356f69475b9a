"""Reference implementations of the jobs in plain DuckDB SQL over the source tables.

Each package keeps these queries in its `sql` folder, one file per job or shared step. They favor
readability over scalability, and the tests compare every job with its reference query. A file
declares its dependencies on the first line as `-- uses: step, step`.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def load_sql_definitions(**extra_sql: str) -> dict[str, str]:
    """Return a self-contained query for every job, step and `extra_sql` entry, keyed by file stem or keyword."""
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    } | extra_sql

    def resolve_dependencies(name: str) -> list[str]:
        first_line = sql_by_name[name].partition("\n")[0]
        direct_deps = (
            first_line.removeprefix(_USES_DIRECTIVE).split(",")
            if first_line.startswith(_USES_DIRECTIVE)
            else []
        )
        return [
            step
            for dep in map(str.strip, direct_deps)
            for step in (*resolve_dependencies(dep), dep)
        ]

    def build_query(name: str) -> str:
        steps = dict.fromkeys([*resolve_dependencies(name), name])
        ctes = ",\n".join(f"{step} AS (\n{sql_by_name[step]})" for step in steps)
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
