"""Jobs that write tables: report files, history by period, resumable runs, ingest."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cohort_rates.plans import history, jobs
from cohort_rates.sources.ingest import OUTCOME_SCHEMA, ingest_outcomes, read_outcome_files
from cohort_rates.sources.tables import MissingColumnsError, read_agencies, read_facts, read_outcomes, table_path
from tests.frames import assert_same_rows


def _fresh(scratch, label):
    return os.path.join(scratch, f"{label}-{uuid.uuid4().hex[:8]}")


def test_written_report_and_directory_are_sorted(spark, small_dir, scratch):
    out = _fresh(scratch, "report")
    written = jobs.write_district_report(spark, small_dir, out)
    keys = [r.district_key for r in written.collect()]
    assert keys == sorted(keys)
    assert_same_rows(written.toPandas(), jobs.district_report(spark, small_dir).toPandas())
    directory = spark.read.parquet(os.path.join(out, "directory"))
    assert directory.count() == jobs.district_directory(spark, small_dir).count()


def test_history_merge_replaces_rerun_periods_and_keeps_others(spark, odd_dir, scratch):
    path = _fresh(scratch, "history")
    jobs.report_history_merge(spark, odd_dir, history_path=path, periods=["2012-13", "2013-14"])
    jobs.report_history_merge(spark, odd_dir, history_path=path, periods=["2013-14"])
    stored = jobs.report_history_merge(spark, odd_dir, history_path=path, periods=["2012-13", "2014-15"])
    expected = jobs.district_report_all_periods(spark, odd_dir).where(
        F.col("school_year").isin("2012-13", "2013-14", "2014-15")
    )
    assert_same_rows(stored.toPandas(), expected.toPandas())


def test_history_after_every_period_equals_all_periods_report(spark, odd_dir, scratch):
    stored = jobs.report_history_merge(spark, odd_dir, history_path=_fresh(scratch, "history"))
    assert_same_rows(stored.toPandas(), jobs.district_report_all_periods(spark, odd_dir).toPandas())


def test_resumable_run_survives_a_stop_and_a_partial_write(spark, odd_dir, scratch):
    path = _fresh(scratch, "resume")
    outcomes, agencies, facts = read_outcomes(spark, odd_dir), read_agencies(spark, odd_dir), read_facts(spark, odd_dir)
    committed = []

    def stop_after_first_group(group):
        committed.extend(group)
        raise KeyboardInterrupt("stopped")

    with pytest.raises(KeyboardInterrupt):
        history.build_reports_resumably(
            outcomes, agencies, facts, path, periods_per_job=2, on_committed=stop_after_first_group
        )
    assert len(committed) == 2
    assert history.completed_periods(spark, path) == set(committed)
    # a later period was being written when the job stopped: leave junk rows in its partition
    junk_period = "2014-15"
    assert junk_period not in committed
    some = jobs.district_report_all_periods(spark, odd_dir).where(F.col("school_year") == junk_period).limit(3)
    some.drop("school_year").write.mode("append").parquet(os.path.join(path, f"school_year={junk_period}"))

    redone = []
    result = history.build_reports_resumably(outcomes, agencies, facts, path, on_committed=redone.extend)
    assert not set(redone) & set(committed)
    assert junk_period in redone
    assert_same_rows(result.toPandas(), jobs.district_report_all_periods(spark, odd_dir).toPandas())

    again = []
    result = history.build_reports_resumably(outcomes, agencies, facts, path, on_committed=again.extend)
    assert again == []
    assert_same_rows(result.toPandas(), jobs.district_report_all_periods(spark, odd_dir).toPandas())


def test_ingest_quarantines_bad_labels_and_reload_does_not_duplicate(spark, odd_dir, scratch):
    target, quarantine = _fresh(scratch, "ingest"), _fresh(scratch, "quarantine")
    source = table_path(odd_dir, "outcomes")
    first = ingest_outcomes(spark, source, target, quarantine)
    total = spark.read.parquet(source).count()
    accepted, rejected = first.accepted.count(), first.quarantined.count()
    assert accepted + rejected == total
    reasons = {r.reason for r in first.quarantined.select("reason").distinct().collect()}
    assert reasons <= {
        "missing period label",
        "blanks around period label",
        "period label not in YYYY-YY form",
        "second year does not follow the first",
    }
    assert first.quarantined.where(F.col("school_year").isNull()).count() > 0
    assert first.accepted.where(F.col("school_year") != F.trim("school_year")).count() == 0
    again = ingest_outcomes(spark, source, target, quarantine)
    assert again.accepted.count() == accepted
    assert again.accepted.columns == list(OUTCOME_SCHEMA.fieldNames())


def test_ingest_fails_on_missing_column(spark, small_dir, scratch):
    broken = _fresh(scratch, "broken")
    spark.read.parquet(table_path(small_dir, "outcomes")).drop("loaded_at").write.parquet(broken)
    with pytest.raises(MissingColumnsError):
        read_outcome_files(spark, broken)


def test_report_steps_as_queries_agree_with_the_report(spark, odd_dir):
    rep = jobs.district_report(spark, odd_dir)
    first_nine = rep.columns[:9]
    assert_same_rows(jobs.named_district_measures(spark, odd_dir).toPandas(), rep.select(*first_nine).toPandas())
    cats = [c for c in rep.columns if c.endswith("_total") and c != "total"] + [
        c for c in rep.columns if c.endswith("_count") and c not in ("math_count", "reading_count")
    ]
    got = jobs.named_category_breakdown(spark, odd_dir)
    cols = ["district_key", "agency_name", "total", *sorted(cats)]
    assert_same_rows(got.select(*cols).toPandas(), rep.select(*cols).toPandas())
