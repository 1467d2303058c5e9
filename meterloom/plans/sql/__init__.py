"""What each query returns, stated plainly in DuckDB SQL over views named like the input tables.

The statements are documentation that the tests can run; no query executes them. They share the common table
expressions in `terms`.
"""

from importlib.resources import files

# Each term uses only those before it.
_SHARED_CTES = (
    "interval_fields",
    "checked_records",
    "typed_records",
    "valid_records",
    "current_readings",
    "file_readings",
    "merged_readings",
    "daily",
    "complete_days",
    "listed_meters",
    "weather_rows",
    "temperatures",
    "listed_temperatures",
    "report_days",
    "valid_lookbacks",
    "valid_events",
    "checked_summary_lines",
    "weather_days",
    "exported_lines",
    "event_usage",
)

# Queries that reach the result of another one by other means.
EQUIVALENT_QUERIES = {
    "stored_searches": "meter_search",
    "stored_lookbacks": "lookback_by_request",
}


def with_shared_ctes(select: str) -> str:
    """A complete statement from a query that uses the shared terms."""
    terms = ",\n".join(
        f"{term} AS (\n{_read_sql(f'terms/{term}')})" for term in _SHARED_CTES
    )
    return f"WITH {terms}\nSELECT * FROM (\n{select})"


def definition(name: str) -> str:
    """The complete statement for the query of this name."""
    return with_shared_ctes(_read_sql(EQUIVALENT_QUERIES.get(name, name)))


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
