"""DuckDB reference queries for the reports, used by the tests to validate the Spark plans.

Each ``NAME.sql`` is stored next to the code it validates and reads the raw feeds by table name. It may also
read other queries as tables, declaring those dependencies in a ``-- uses: NAME, ...`` line.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the paths of the SQL files in the package and ``extra_dirs``, keyed by query name."""
    return {
        path.stem: path
        for directory in (_PACKAGE, *extra_dirs)
        for path in sorted(directory.rglob("*.sql"))
    }


def build_sql_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained statement for the named query, with its transitive dependencies as CTEs."""
    files, ctes = find_sql_files(*extra_dirs), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
