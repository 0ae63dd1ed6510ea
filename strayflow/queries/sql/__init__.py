"""DuckDB reference SQL for queries with exact results. Tests compare its output with the Spark results.

The SQL favours readability over performance and shares no logic with the Spark code. Each file in ``shared``
defines a CTE, named after the file, that other files can reference.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def load_sql(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Load the statement in ``sql_dir/<name>.sql`` along with the shared CTEs it depends on."""
    return prepend_shared_ctes((sql_dir / f"{name}.sql").read_text())


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs required by ``statement``, in dependency order."""
    shared_ctes = {
        path.stem: path.read_text() for path in (SQL_FOLDER / "shared").glob("*.sql")
    }
    required_ctes: list[str] = []

    def resolve_dependencies(sql: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in shared_ctes and table not in required_ctes:
                resolve_dependencies(shared_ctes[table])
                required_ctes.append(table)

    resolve_dependencies(statement)
    if not required_ctes:
        return statement
    definitions = ",\n".join(
        f"{table} AS (\n{shared_ctes[table]})" for table in required_ctes
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"
