"""A 16-row survey through the standard load and the reports, checked in order."""

from decimal import Decimal as D

import pytest

from paylens.operators import reports
from paylens.operators.cleaning import CORE_COLUMNS, clean_salaries, outlier_fence, prepare_answers
from paylens.operators.quality import describe_numeric, missing_counts, validate
from paylens.sources.tables import null_missing_tokens

# Made-up survey answers with the usual dirt: padded and mixed-case text,
# a token title, a junk and a missing amount, an outlier and a zero salary.
ROWS = [
    (1, " Data Engineer ", "100000", "Senior", "Remote"),
    (2, "DATA ENGINEER", "120000", "senior", "In-person"),
    (3, "data engineer", "80000", "Mid", "Hybrid"),
    (4, "Data Scientist", "150000", "Senior ", "Remote"),
    (5, "Data Scientist", "90000", "MID", "Remote"),
    (6, "Data Analyst", "50000", "Entry", "In-person"),
    (7, "Data Analyst", "60000", "entry", "Hybrid"),
    (8, "Head of Data", "200000", "Executive", "In-person"),
    (9, "Data Analyst", "45000", "Junior", "remote"),
    (10, "ML Engineer", "130000", "", ""),
    (11, "NA", "70000", "Mid", "Remote"),
    (12, "ML Engineer", "9000000", "Senior", "Remote"),
    (13, "ML Engineer", "abc", "Senior", "Hybrid"),
    (14, "Data Analyst", "", "Entry", "Remote"),
    (15, "Intern", "0", "Entry", "In-person"),
    (16, "ML Engineer", "140000", "Senior", "Hybrid"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return null_missing_tokens(spark.createDataFrame(ROWS, "row_id long, " + ", ".join(
        f"{c} string" for c in CORE_COLUMNS)))


@pytest.fixture(scope="module")
def clean(raw):
    return clean_salaries(raw).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_profiles_of_raw_input(raw):
    assert sorted(rows(missing_counts(raw.drop("row_id")))) == [
        ("experience_level", 1), ("job_title", 1), ("salary_in_usd", 1), ("work_setting", 1)]
    d = describe_numeric(prepare_answers(raw), "salary_in_usd").first()
    assert d["count"] == 14 and d["min"] == 0 and d["max"] == 9000000
    assert (d["p25"], d["p50"], d["p75"]) == (62500, 95000, 137500)
    assert round(d["mean"], 2) == 731071.43 and round(d["stddev"], 2) == 2380504.29


def test_fence(raw):
    fence = outlier_fence(prepare_answers(raw))
    assert (fence.p_low, fence.p_high) == pytest.approx((29250, 3280000))
    assert fence.bounds() == pytest.approx((-4846875, 8156125))


def test_kept_rows(clean):
    assert clean.count() == 12
    assert validate(clean).first()["is_valid"] is False


def test_salary_by_title(clean):
    assert rows(reports.salary_by_title(clean)) == [
        (1, "head of data", D("188000.00"), 1), (2, "ml engineer", D("126900.00"), 2),
        (3, "data scientist", D("112800.00"), 2), (4, "data engineer", D("94000.00"), 3),
        (5, "data analyst", D("48566.67"), 3), (6, "intern", D("0.00"), 1)]


def test_salary_by_experience(clean):
    assert rows(reports.salary_by_experience(clean)) == [
        ("entry", D("34466.67"), D("0.00"), D("56400.00"), D("30216.77"), 3, 1),
        ("mid", D("79900.00"), D("75200.00"), D("84600.00"), D("6646.80"), 2, 2),
        ("senior", D("119850.00"), D("94000.00"), D("141000.00"), D("20843.14"), 4, 3),
        ("executive", D("188000.00"), D("188000.00"), D("188000.00"), None, 1, 4),
        ("junior", D("42300.00"), D("42300.00"), D("42300.00"), None, 1, 5),
        (None, D("122200.00"), D("122200.00"), D("122200.00"), None, 1, 5)]


def test_salary_by_work_setting(clean):
    assert rows(reports.salary_by_work_setting(clean)) == [
        (None, D("122200.00"), D("122200.00"), D("122200.00"), None, 1, None, None, None, D("8.33")),
        ("Télétravail", D("106533.33"), D("84600.00"), D("141000.00"), D("30216.77"), 3,
         D("117500.00"), D("84600.00"), None, D("25.00")),
        ("Hybride", D("87733.33"), D("56400.00"), D("131600.00"), D("39135.32"), 3,
         D("131600.00"), D("75200.00"), D("56400.00"), D("25.00")),
        ("Présentiel", D("86950.00"), D("0.00"), D("188000.00"), D("81722.36"), 4,
         D("112800.00"), None, D("23500.00"), D("33.33")),
        (None, D("42300.00"), D("42300.00"), D("42300.00"), None, 1, None, None, None, D("8.33"))]


def test_experience_summary(clean):
    assert rows(reports.experience_summary(clean)) == [
        ("executive", 188000, 1), (None, 122200, 1), ("senior", 119850, 4), ("mid", 79900, 2),
        ("junior", 42300, 1), ("entry", 34467, 3)]


def test_work_setting_distribution(clean):
    assert sorted(rows(reports.work_setting_distribution(clean)), key=str) == sorted([
        (None, 1, 122200), ("Remote", 3, 106533), ("Hybrid", 3, 87733), ("In-person", 4, 86950),
        ("remote", 1, 42300)], key=str)


def test_display_lines(clean):
    lines = [r.line for r in reports.format_title_report(reports.salary_by_title(clean)).collect()]
    assert lines[4] == "📊 data analyst:  48566€ (Nombre de postes: 3)"
    by_level = reports.format_experience_report(reports.salary_by_experience(clean)).collect()
    assert by_level[0]["fourchette"] == " 0€ -  56400€" and by_level[3]["ecart_type"] is None
    assert by_level[5]["niveau"] is None
    by_setting = reports.format_setting_report(reports.salary_by_work_setting(clean)).collect()
    assert by_setting[1]["postes"] == "3 (25.00% du total)"
    assert by_setting[1]["par_niveau"] == ["Senior :  117500€", "Mid :  84600€"]
    assert by_setting[0]["par_niveau"] == []


def test_top_k_ties_go_to_smaller_title(spark):
    df = spark.createDataFrame([(f"t{i:02d}", 100.0) for i in range(11)], "job_title string, salary_in_eur double")
    top = rows(reports.salary_by_title(df))
    assert len(top) == 10 and top[-1][1] == "t09"


def test_partitioning_does_not_change_results(raw, clean):
    spread = clean_salaries(raw.repartition(5, "row_id"))
    assert sorted(rows(spread), key=str) == sorted(rows(clean), key=str)
    assert rows(reports.salary_by_title(spread)) == rows(reports.salary_by_title(clean))


def test_group_counts_add_up(clean):
    n = clean.count()
    for report, col in ((reports.salary_by_experience(clean), "nombre_postes"),
                        (reports.salary_by_work_setting(clean), "nombre_postes"),
                        (reports.work_setting_distribution(clean), "count"),
                        (reports.level_setting_matrix(clean), "count")):
        assert sum(r[col] for r in report.collect()) == n
