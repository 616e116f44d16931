"""Reference SQL definitions of the job outputs, stored next to the job code as ``<name>.sql``.

The queries target DuckDB, favor clarity over scalability and use the default dates. Tests compare
each job with its reference query. A file declares its dependencies in a ``-- uses: a, b`` line.
"""

import re
from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent


def load_sql_definition(name: str, *extra_folders: Path) -> str:
    """Return a self-contained query over the source tables, with its dependencies included as CTEs."""
    files = {
        path.stem: path
        for folder in (SQL_LIBRARY_DIR, *extra_folders)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
