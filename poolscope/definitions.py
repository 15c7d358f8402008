"""Reference SQL definitions of the queries, in DuckDB's dialect.

The definitions live in each package's ``sql`` folder and favour clarity over speed. Tests compare
the Spark results against them. One definition can reference another by its file name.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def definition(name: str, *extra_folders: Path) -> str:
    """Return the definition ``name`` as a single SQL statement, with its dependencies as CTEs."""
    folders = [*_PACKAGE.glob("*/sql"), *extra_folders]
    files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text()
        for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if source in files and source not in ctes:
                add_cte(source)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
