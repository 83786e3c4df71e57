"""Reference implementations of the named queries, in plain DuckDB SQL over the input tables.

The statements are in each package's ``sql`` directory. They favour clarity over speed and are used
to cross-check the Spark jobs. A ``-- uses: a, b`` line includes other statements as CTEs.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_definitions() -> list[str]:
    return sorted(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined as CTEs."""
    statement = _SQL_FILES[name].read_text()
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    if not uses_match:
        return statement
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql_definition(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
