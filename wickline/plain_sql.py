"""Reference implementations of the queries in plain single-machine SQL (DuckDB dialect).

Each package keeps these statements in its `sql` folder, one file per query, written against views named after
the input tables. They define the expected results as directly as possible, and the tests compare the Spark jobs
against them. A `-- uses: a, b` directive makes the statements in those files available as CTEs.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by file stem, with their dependencies included as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_DIRECTIVE.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                resolved
                for dep in direct_deps
                for resolved in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{sql_by_name[dep]})"
            for dep in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
            if ctes
            else sql_by_name[name]
        )

    return {name: build_statement(name) for name in sql_by_name}
