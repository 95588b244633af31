"""Reference SQL for the jobs, as an independent statement of what each returns.

Each job in `cohort_rates.plans.jobs` that can be stated in plain SQL has a file
`sql/<job name>.sql` here, written for DuckDB over views named `outcomes`, `agencies`
and `facts`. The SQL is deliberately written the long way (separate aggregates and
joins, one per measure), so comparing it with the fused Spark plan checks
the plan rather than restating it. Parameters appear as `{period}`-style fields.
"""

from __future__ import annotations

from pathlib import Path

from cohort_rates.spec import DEFAULT_PERIOD

SQL_DIR = Path(__file__).parent / "sql"

# Parameter values used when a caller names none; they match the jobs' defaults.
DEFAULT_PARAMS = {
    "period": DEFAULT_PERIOD,
    "base_period": "2008-09",
    "from_period": "2011-12",
    "to_period": DEFAULT_PERIOD,
    "code": "CD",
    "lag_days": 180,
    "cutoff": "0.01e0",
    "bins": 10,
    "k": 10,
}


def _quote(value) -> str:
    """A value as it goes into the SQL text: strings have quotes doubled."""
    return str(value).replace("'", "''") if isinstance(value, str) else str(value)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, **params) -> str:
    """The SQL of job `name` with its parameters filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    values = {**DEFAULT_PARAMS, **params}
    return text.format(**{k: _quote(v) for k, v in values.items()})
