"""Jobs over raw CSV landing files (one physical line per row)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.cleaning import CLEAN_COLUMNS, clean_salaries
from paylens.plans.loads import store_clean
from paylens.session import new_run_dir
from paylens.sources.landing import LandingScan, scan_landing
from paylens.sources.store import read_stored, write_table
from paylens.sources.tables import read_table


def _scan(spark: SparkSession, tables_dir: str, run: str | None = None) -> LandingScan:
    stage_path = f"{run}/classified_lines" if run else None
    return scan_landing(read_table(spark, tables_dir, "landing_lines"), stage_path=stage_path)


def quarantine(scan: LandingScan, run: str) -> None:
    """Write rejected files and rejected lines as quarantine tables."""
    write_table(scan.rejected_files, f"{run}/quarantine_files")
    write_table(scan.rejected_lines, f"{run}/quarantine_lines")


def csv_landing_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted data lines parsed into the four needed columns, as text."""
    run = new_run_dir(spark, "landing-scan")
    scan = _scan(spark, tables_dir, run)
    quarantine(scan, run)
    return scan.accepted


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: accepted or not, and its lines by outcome."""
    return _scan(spark, tables_dir, new_run_dir(spark, "landing-audit")).audit


def csv_landing_clean_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Landing files -> the stored cleaned salary table (one fence over all lines).

    Returns the kept rows with their file_id and line_no; the stored table
    itself has the five standard columns.
    """
    run = new_run_dir(spark, "landing-load")
    scan = _scan(spark, tables_dir, run)
    quarantine(scan, run)
    clean = clean_salaries(scan.accepted, keep=["file_id", "line_no"], stage_path=f"{run}/prepared")
    kept = f"{run}/kept_lines"
    write_table(clean, kept)
    store_clean(spark, read_stored(spark, kept).select(*CLEAN_COLUMNS), target or f"{run}/salaries")
    return read_stored(spark, kept)
