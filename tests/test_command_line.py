from __future__ import annotations

from cohort_rates.__main__ import _parameter, available_jobs


def test_parameters_become_what_the_job_expects():
    table = available_jobs()
    assert _parameter(table["report_history_merge"], "periods", "2012-13") == ["2012-13"]
    assert _parameter(table["category_set_filter"], "codes", "TBI,V") == ["TBI", "V"]
    assert _parameter(table["rate_histogram"], "bins", "20") == 20
    assert _parameter(table["district_report"], "period", "2012-13") == "2012-13"
    assert {"peer_districts", "outcomes_curate"} <= set(table) and not any(name.startswith("_") for name in table)
