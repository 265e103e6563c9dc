"""Loading headed CSV files into the stored salary table, on small made-up files."""

import pytest
from pyspark.errors import AnalysisException

from paylens.plans.loads import csv_file_load

# Made-up answers: a line break, doubled quotes, a backslash, edge spaces, non-Latin text and a missing token.
ANSWERS = [('Data\nEngineer', "100", "Mid", "Remote"), ('say ""hi"", \\now', "110", " Senior ", " Hybrid "),
           ("Αναλυτής", "120", "N/A", "In-person"), ("", "115", "Mid", "Remote")]
STORED = [("data\nengineer", 100.0, "mid", "Remote"), ('say "hi", \\now', 110.0, "senior", " Hybrid "),
          ("αναλυτής", 120.0, None, "In-person")]


def write(folder, name, header, rows):
    text = "\n".join([header, *(",".join(f'"{v}"' for v in r) for r in rows)]) + "\n"
    (folder / name).write_text(text, encoding="utf-8")


def test_files_in_any_column_order(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    write(folder, "a.csv", "job_title,salary_in_usd,experience_level,work_setting,comment", [(*r, "x") for r in ANSWERS])
    target = str(tmp_path / "salaries")
    found = csv_file_load(spark, str(folder), target)
    assert sorted(tuple(r)[:4] for r in found.collect()) == sorted(STORED, key=lambda r: r[0])
    write(folder, "a.csv", "work_setting,comment,experience_level,job_title,salary_in_usd",
          [(r[3], "x", r[2], r[0], r[1]) for r in ANSWERS[:2]])
    assert sorted(tuple(r)[:4] for r in csv_file_load(spark, str(folder), target).collect()) == sorted(STORED[:2])
    assert spark.read.parquet(target).count() == 2  # the earlier table is replaced


def test_missing_path_and_column_fail_and_keep_the_table(spark, tmp_path):
    folder, target = tmp_path / "in", str(tmp_path / "salaries")
    folder.mkdir()
    write(folder, "a.csv", "job_title,salary_in_usd,experience_level,work_setting", ANSWERS)
    csv_file_load(spark, str(folder), target)
    write(folder, "a.csv", "Job_Title,salary_in_usd,experience_level,work_setting", ANSWERS)
    with pytest.raises(ValueError, match="job_title"):
        csv_file_load(spark, str(folder), target)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_file_load(spark, str(tmp_path / "none"), target)
    assert spark.read.parquet(target).count() == 3
