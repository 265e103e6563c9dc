"""CSV landing lines parse like Python's csv module, by exact header name."""

import csv

from hypothesis import given, settings, strategies as st

from paylens.functions.text import MISSING_TOKENS
from paylens.sources.landing import scan_landing

SCHEMA = "file_id long, line_no long, line string"
NEEDED = ["job_title", "salary_in_usd", "experience_level", "work_setting"]


def lines_of(file_id, text_lines):
    return [(file_id, i + 1, line) for i, line in enumerate(text_lines)]


def expected_rows(file_id, text_lines):
    header = next(csv.reader([text_lines[0]]))
    out = []
    for no, line in enumerate(text_lines[1:], start=2):
        if line == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) > len(header):
            continue
        rec = dict(zip(header, fields))
        out.append((file_id, no, *[None if rec.get(c) in MISSING_TOKENS else rec.get(c) for c in NEEDED]))
    return out


def quote(v):
    return '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"') or v != v.strip() else v


# Made-up field values: commas, quotes, edge spaces and missing tokens.
field = st.sampled_from(["Data Engineer", "a,b", 'say "hi"', " Senior", "NA", "", "120000", "x"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(field, min_size=5, max_size=5), min_size=1, max_size=6),
       st.permutations(NEEDED + ["comment"]))
def test_scan_matches_python_csv(spark, records, header):
    text = [",".join(header)] + [",".join(quote(v) for v in r) for r in records]
    got = scan_landing(spark.createDataFrame(lines_of(7, text), SCHEMA)).accepted
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected_rows(7, text), key=str)


def test_files_lines_and_audit(spark):
    good = ["work_setting,job_title,experience_level,salary_in_usd",
            'Remote,"Analyst, BI ""Core""", Senior,52000', "", "Hybrid,Data Engineer",
            "Remote,Too,Many,Fields,Here", '"Remote","NA","<NA>","1"', 'Remote,"cut short']
    bad = ["Job_Title,salary_in_usd,experience_level,work_setting", "x,1,mid,Remote"]
    rows = lines_of(1, good) + lines_of(2, bad) + [(3, 2, "orphan,line")]
    scan = scan_landing(spark.createDataFrame(rows, SCHEMA))
    got = sorted(map(tuple, scan.accepted.collect()))
    assert got == [(1, 2, 'Analyst, BI "Core"', "52000", " Senior", "Remote"),
                   (1, 4, "Data Engineer", None, None, "Hybrid"),
                   (1, 6, None, "1", None, "Remote"),
                   (1, 7, "cut short", None, None, "Remote")]
    assert [tuple(r) for r in scan.rejected_lines.collect()] == [(1, 5, "Remote,Too,Many,Fields,Here")]
    files = {r.file_id: (r.reason, r.missing) for r in scan.rejected_files.collect()}
    assert files == {2: ("missing_column", ["job_title"]), 3: ("missing_column", NEEDED)}
    audit = {r.file_id: tuple(r)[1:] for r in scan.audit.collect()}
    assert audit[1] == ("accepted", [], 6, 1, 1, 4)
    assert audit[2] == ("missing_column", ["job_title"], 1, 0, 0, 0)
    assert audit[3] == ("missing_column", NEEDED, 1, 0, 0, 0)


def python_scan(rows):
    """The landing rules in plain Python: csv module per line, exact header names."""
    by_file = {}
    for file_id, line_no, line in rows:
        by_file.setdefault(file_id, {})[line_no] = line
    accepted, audit = [], {}
    for file_id, lines in by_file.items():
        header = next(csv.reader([lines[1]])) if 1 in lines else None
        missing = [c for c in NEEDED if header is None or c not in header]
        data = {no: text for no, text in lines.items() if no > 1}
        blank = sum(1 for t in data.values() if t == "")
        too_many = 0
        ok = 0
        for no, text in sorted(data.items()):
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if header is not None and len(fields) > len(header):
                too_many += 1
                continue
            if missing:
                continue
            ok += 1
            rec = dict(zip(header, fields))
            accepted.append((file_id, no, *[None if rec.get(c) is None or rec[c] in MISSING_TOKENS else rec[c]
                                            for c in NEEDED]))
        audit[file_id] = ("accepted" if not missing else "missing_column", missing, len(data), blank,
                          too_many, ok if not missing else 0)
    return accepted, audit


def test_real_landing_files_match_python(spark, data_dir):
    import pyarrow.parquet as pq
    for sf in ("sf0.001", "sf0.01"):
        path = f"{data_dir}/{sf}/landing_lines.parquet"
        t = pq.read_table(path).to_pydict()
        rows = list(zip(t["file_id"], t["line_no"], t["line"]))
        want_rows, want_audit = python_scan(rows)
        scan = scan_landing(spark.read.parquet(path))
        assert sorted(map(tuple, scan.accepted.collect()), key=str) == sorted(want_rows, key=str)
        got_audit = {r.file_id: tuple(r)[1:] for r in scan.audit.collect()}
        assert got_audit == want_audit


def test_very_many_quoted_fields_in_one_line(spark):
    names = NEEDED + [f"c{i}" for i in range(100_000)]
    values = [f'"{i}, ""x"""' for i in range(len(names))]
    wide = [",".join(f'"{n}"' for n in names), ",".join(values), ",".join(values + ['"more"']), '"' + ',""' * 100_000]
    scan = scan_landing(spark.createDataFrame(lines_of(1, wide), SCHEMA))
    assert [tuple(r) for r in scan.accepted.where("line_no = 2").collect()] == [(1, 2, *(f'{i}, "x"' for i in range(4)))]
    assert [r.line_no for r in scan.rejected_lines.collect()] == [3]
