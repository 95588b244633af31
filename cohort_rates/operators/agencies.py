"""The agency register: versions of agency rows and the current register built from them.

The register receives change rows (a new name, a new parent) with the time they were
recorded. The current register keeps, per agency key, the version with the greatest
`updated_at`; ties go to the greatest name, a null name ranking lowest. Taking that
maximum is associative, commutative and idempotent, so folding change batches in any
order, or twice, gives the same register, and it runs as a plain aggregation with
partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_rates.operators.sequence import with_previous
from cohort_rates.sources.tables import require_columns

AGENCY_REGISTER_COLUMNS = ("agency_key", "agency_name", "agency_type", "parent_key", "updated_at")


def current_agencies(versions: DataFrame) -> DataFrame:
    """One row per agency key: its latest version, all columns copied unchanged.

    A struct compares field by field with null lowest, so the maximum of
    (updated_at, agency_name, agency_type, parent_key) picks the latest version, then
    the greatest name, deterministically.
    """
    require_columns(versions, AGENCY_REGISTER_COLUMNS, "agencies")
    latest = versions.groupBy("agency_key").agg(
        F.max(F.struct("updated_at", "agency_name", "agency_type", "parent_key")).alias("_v")
    )
    return latest.select(
        "agency_key",
        F.col("_v.agency_name").alias("agency_name"),
        F.col("_v.agency_type").alias("agency_type"),
        F.col("_v.parent_key").alias("parent_key"),
        F.col("_v.updated_at").alias("updated_at"),
    )


def upsert_agencies(register: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge change rows into a current register by agency key.

    An older version never replaces a newer one, and re-applying the same changes
    leaves the register as it is.
    """
    cols = list(AGENCY_REGISTER_COLUMNS)
    incoming = changes.select(*cols)
    merged = incoming if register is None else register.select(*cols).unionByName(incoming)
    return current_agencies(merged)


def agency_name_changes(versions: DataFrame) -> DataFrame:
    """Every version after the first of a key that has several, with the name before it.

    Versions are ordered by updated_at, then name with null first. The previous version
    is found by a global sort rather than a window per key, so an agency with a very
    large number of versions is still spread over many tasks.
    """
    require_columns(versions, ("agency_key", "agency_name", "updated_at"), "agencies")
    rows = versions.select("agency_key", "updated_at", "agency_name")
    ranked = with_previous(
        rows,
        "agency_key",
        [F.col("updated_at").asc(), F.col("agency_name").asc_nulls_first()],
        ["agency_name"],
        prefix="previous_",
    )
    return ranked.where(F.col("_has_previous")).select(
        "agency_key", "updated_at", "agency_name", F.col("previous_agency_name").alias("previous_name")
    )
