"""DuckDB SQL reference implementations that the tests compare query results against.

``<query>.sql`` lives in the query's package. It can read the input tables and the statements in
``relations/``, which are added as CTEs. ``<query>.<relation>.sql`` overrides one for that query.
"""

import re
import sys
from collections.abc import Callable
from importlib.resources import files

# In dependency order: each relation references only earlier ones.
RELATIONS = (
    "checked_responses",
    "readings",
    "latest_readings",
    "ingested_days",
    "landed_trips",
    "judged_trips",
    "clean_trips",
    "staged_trips",
    "landed_weather",
    "labelled_weather",
    "staged_weather",
    "mart",
    "cohort_days",
    "study_days",
)


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL as one self-contained statement, or None if it has none."""
    if not (package := sys.modules[query.__module__].__package__):
        return None
    package_dir = files(package)
    sql_file = package_dir / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    ctes = [f"result AS (\n{sql_file.read_text(encoding='utf-8')})"]
    for relation in reversed(RELATIONS):
        if any(re.search(rf"\b(FROM|JOIN) {relation}\b", cte) for cte in ctes):
            sql_file = package_dir / f"{query.__name__}.{relation}.sql"
            if not sql_file.is_file():
                sql_file = files(__package__) / "relations" / f"{relation}.sql"
            ctes.insert(0, f"{relation} AS (\n{sql_file.read_text(encoding='utf-8')})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
