"""Reference implementations of the jobs in DuckDB SQL, over views named after the datasets.

Each `sql/<name>.sql` defines a job's result as simply as possible, without optimising for scale. Tests
compare the Spark jobs against these queries. A file declares its dependencies in a `-- uses:` line.
Timestamps are returned as UTC wall-clock values.
"""

import re
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _load_with_dependencies(dependency)
    return ctes | {name: sql}


def plain_sql(name: str) -> str:
    """Return the named query as a self-contained statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
