"""The stored table: replace, append, columns, SQL, CSV input, documented shape."""

import pytest
from pyspark.sql import functions as F

from paylens.sources.csv import read_csv
from paylens.sources.store import conform_table, query_table, table_columns, write_table


def clean_frame(spark, rows):
    return spark.createDataFrame(rows, "job_title string, salary_in_usd double, experience_level string, "
                                       "work_setting string, salary_in_eur double")


def test_replace_append_columns_and_query(spark, scratch):
    path = f"{scratch}/salaries"
    write_table(clean_frame(spark, [("a", 1.0, "mid", "Remote", 0.94)] * 3), path)
    write_table(clean_frame(spark, [("b", 2.0, "mid", "Remote", 1.88)]), path)
    assert spark.read.parquet(path).count() == 1
    write_table(clean_frame(spark, [("c", 3.0, "mid", "Remote", 2.82)]), path, mode="append")
    assert spark.read.parquet(path).count() == 2
    assert [r.column_name for r in table_columns(spark, path).collect()] == [
        "job_title", "salary_in_usd", "experience_level", "work_setting", "salary_in_eur"]
    got = query_table(spark, path, "SELECT count(*) AS n FROM salaries").first()["n"]
    assert got == 2


def test_csv_reader(spark, scratch):
    path = f"{scratch}/in.csv"
    with open(path, "w", encoding="utf-8") as f:
        # Made-up CSV with reordered and extra columns and quoted fields.
        f.write('extra,work_setting,salary_in_usd,job_title,experience_level\n'
                'x,Remote,100,"a""b",NA\ny,Hybrid,,"a,b",Senior\n')
    rows = [tuple(r) for r in read_csv(spark, path).collect()]
    assert rows == [('a"b', "100", None, "Remote"), ("a,b", None, "Senior", "Hybrid")]
    with pytest.raises(ValueError):
        read_csv(spark, path, ["job_title", "salary"])


def test_conform_table(spark):
    df = clean_frame(spark, [("a" * 255, 1.0000005, "mid", "Remote", 0.94), ("b" * 256, 1.0, "mid", "x", 1.0),
                             ("c", 2.0, "é" * 50, "Hybrid", 1.88), ("d", 2.0, "e" * 51, "Hybrid", 1.88)])
    conformed, quarantined = conform_table(df)
    got = conformed.orderBy("job_title").collect()
    assert [r.job_title[0] for r in got] == ["a", "c"]
    assert str(got[0].salary_in_usd) == "1.000001"
    assert conformed.select(F.count_distinct("id")).first()[0] == 2
    assert quarantined.count() == 2


def test_jdbc_replace(spark):
    # An in-memory embedded database inside this process; nothing listens on a port.
    from paylens.sources.store import write_jdbc
    url = "jdbc:derby:memory:paylens_store;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write_jdbc(clean_frame(spark, [("a", 1.0, "mid", "Remote", 0.94)] * 2), url, "SALARIES", properties=props)
    write_jdbc(clean_frame(spark, [("b", 2.0, "mid", "Hybrid", 1.88)]), url, "SALARIES", properties=props)
    back = spark.read.jdbc(url, "SALARIES", properties=props)
    assert [tuple(r) for r in back.collect()] == [("b", 2.0, "mid", "Hybrid", 1.88)]
