"""Report specification: the column names, pass rule and categories of a rate report.

A `ReportSpec` names the columns an outcome table must carry and how they are read.
Its defaults describe the district report on student assessment outcomes: rows of one
school year, minus those whose status marks them excluded, grouped by accountable
district, with disability codes as strata and math and reading as the two measures.
Every operator takes a spec, so a school-level or other report only needs another one.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Period used when a caller names none, in the school-year label format YYYY-YY.
DEFAULT_PERIOD = "2012-13"

# z of the one-sided Wilson lower bound used by the report (about 86.8% one-sided).
DEFAULT_Z = 1.115

# Status value that marks an outcome row as excluded from the cohort.
EXCLUDED_STATUS = "DSK"

# Proficiency levels that count as passing (proficient and advanced).
PASSING_LEVELS = (3, 4)

# Report categories in report column order, each with the disability codes it holds.
# Codes are matched exactly; a code listed nowhere (or null) falls in no category.
REPORT_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("A", ("A",)),
    ("OHI", ("OHI",)),
    ("EBD", ("EBD",)),
    ("LD", ("LD",)),
    ("SL", ("SL",)),
    ("CD", ("CD",)),
    ("N", ("N",)),
    ("MISC", ("H", "V", "OI", "Y", "TBI")),
)

# The seven outcome columns a report reads.
OUTCOME_COLUMNS = (
    "school_year",
    "student_key",
    "district_key",
    "school_key",
    "reading_level",
    "disability_code",
    "math_level",
)

# All ten columns of an outcome row as delivered by the loader.
OUTCOME_ALL_COLUMNS = OUTCOME_COLUMNS + ("status_code", "test_date", "loaded_at")


@dataclass(frozen=True)
class Measure:
    """One measured outcome: the level column and the prefix of its output columns."""

    name: str
    level_col: str


@dataclass(frozen=True)
class ReportSpec:
    period_col: str = "school_year"
    status_col: str = "status_code"
    excluded_status: str = EXCLUDED_STATUS
    group_col: str = "district_key"
    stratum_col: str = "disability_code"
    measures: tuple[Measure, ...] = (
        Measure("math", "math_level"),
        Measure("reading", "reading_level"),
    )
    passing_levels: tuple[int, ...] = PASSING_LEVELS
    categories: tuple[tuple[str, tuple[str, ...]], ...] = field(default=REPORT_CATEGORIES)
    z: float = DEFAULT_Z

    def with_group(self, group_col: str) -> "ReportSpec":
        return replace(self, group_col=group_col)

    @property
    def level_cols(self) -> tuple[str, ...]:
        return tuple(m.level_col for m in self.measures)

    @property
    def category_names(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.categories)

    def codes_of(self, category: str) -> tuple[str, ...]:
        for name, codes in self.categories:
            if name == category:
                return codes
        raise KeyError(f"unknown category {category!r}; known: {self.category_names}")


DISTRICT_SPEC = ReportSpec()
SCHOOL_SPEC = ReportSpec(group_col="school_key")
