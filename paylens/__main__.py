"""Run one paylens job from the command line.

    python -m paylens plans.reports.salary_by_title /data/survey
    python -m paylens plans.loads.salary_clean_load /data/survey --output /warehouse/salaries

The job is named by its module path under ``paylens`` and its function;
the result is shown, or written as Parquet with ``--output``.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from paylens.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m paylens", description="Run a paylens job.")
    parser.add_argument("job", help="module and function under paylens, e.g. plans.reports.salary_by_title")
    parser.add_argument("tables_dir", help="folder holding the survey tables (pay_records.parquet, ...)")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    module_name, _, function = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"paylens.{module_name}"), function)
    result = job(get_session(master=args.master), args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
