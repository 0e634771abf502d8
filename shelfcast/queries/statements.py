"""DuckDB SQL reference implementations that the tests use to cross-check job results.

Each file in ``sql/`` queries the dataset's tables as views and favors clarity over performance.
A ``-- uses: a, b`` line declares its dependencies on other SQL files.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Build the query for ``sql/<name>.sql`` with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{step} AS (\n{sql})" for step, sql in _resolve_sql_steps(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_steps(name: str) -> dict[str, str]:
    sql = resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
    steps = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            steps |= _resolve_sql_steps(dependency)
    return steps | {name: sql}
