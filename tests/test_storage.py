import datetime as dt
import os

from chanscope import schemas
from chanscope.session import fresh_folder
from chanscope.sources.curated import read_curated, write_curated

D = dt.date

# Titles below are made up for the test: they carry the characters that break naive CSV.
TITLES = ['Comma, "quoted" title', "Line one\nline two", "  outer spaces  ", "日本語のタイトル",
          "தமிழ் தலைப்பு", "emoji 🎬", "", '""', "trailing\r\n", "#hash start", "back\\slash"]


def test_curated_dynamic_overwrite_and_full_replace(spark):
    schema = schemas.VIDEO_METRICS
    out = fresh_folder(spark, "curated-test")
    a = spark.createDataFrame([(1, 1, 0, 1, "v1", D(2024, 1, 1)), (2, 2, 0, 2, "v1", D(2024, 1, 2))],
                              schema)
    write_curated(a, out, ["inserted_date"])
    b = spark.createDataFrame([(9, 9, 0, 9, "v1", D(2024, 1, 2))], schema)
    write_curated(b, out, ["inserted_date"])
    assert sorted(r.views for r in read_curated(spark, out, schema).collect()) == [1, 9]
    write_curated(b, out, ["inserted_date"], replace_all=True)
    assert [r.views for r in read_curated(spark, out, schema).collect()] == [9]


def test_plain_csv_exposed_to_sql(spark):
    from chanscope.sources.catalog import read_csv, sql_over

    folder = fresh_folder(spark, "csv-sql")
    rows = [(1, "Sales", 100.0), (2, "Sales", 300.0), (3, "Ops", None), (4, None, 50.0)]
    spark.createDataFrame(rows, schemas.EMPLOYEES).write.option("header", "true").csv(folder)
    staff = read_csv(spark, folder, schemas.EMPLOYEES)
    ranked = sql_over(spark, {"staff": staff},
                      "SELECT emp_id, dense_rank() OVER (PARTITION BY dept ORDER BY salary DESC) "
                      "AS r FROM staff")
    assert sorted(map(tuple, ranked.collect())) == [(1, 2), (2, 1), (3, 1), (4, 1)]
