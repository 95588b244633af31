"""Run one job from the command line and write its result.

    python -m cohort_rates district_report --tables /data/tables --out /data/out/report \
        --param period=2012-13

Without --out the first rows are printed. Parameters are passed to the job as keyword
arguments; whole numbers and decimals are converted, lists are given with commas between
their items (periods=2012-13,2013-14), everything else stays text.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cohort_rates.plans import forecast, integrity, jobs, peers, release, students, studies


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def _parameter(job, name: str, text: str):
    """`text` as the job expects it: a comma-separated list where it takes a sequence."""
    expected = inspect.signature(job).parameters.get(name)
    if expected is not None and "Sequence" in str(expected.annotation):
        return text.split(",")
    return _value(text)


def available_jobs() -> dict:
    """Functions of (spark, tables_dir, ...) in the job modules."""
    return {
        name: fn
        for module in (jobs, students, studies, peers, release, integrity, forecast)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and fn.__module__ == module.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(prog="cohort_rates", description="Run a cohort_rates job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("--tables", required=True, help="folder holding outcomes, agencies and facts")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _parameter(table[args.job], name, value)
    spark = (
        SparkSession.builder.appName(f"cohort_rates {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = table[args.job](spark, args.tables, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
