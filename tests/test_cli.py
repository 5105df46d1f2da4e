import os

from chanscope.__main__ import main


def test_cli_writes_a_result_and_refuses_to_overwrite(spark, data_root, tmp_path):
    out = str(tmp_path / "most_watched")
    root = os.path.join(data_root, "sf0.001")
    assert main(["most_watched", "--root", root, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    try:
        main(["most_watched", "--root", root, "--out", out])
    except Exception as err:
        assert "already exists" in str(err).lower() or "path_already_exists" in str(err).lower()
    else:
        raise AssertionError("an existing output folder was replaced")


def test_cli_runs_ad_hoc_sql_over_the_tables(spark, data_root, tmp_path):
    out = str(tmp_path / "means")
    root = os.path.join(data_root, "sf0.001")
    sql = "SELECT dept, avg(salary) AS avg_salary FROM employees GROUP BY dept"
    assert main(["--root", root, "--sql", sql, "--out", out]) == 0
    got = {r.dept: r.avg_salary for r in spark.read.parquet(out).collect()}
    want = {r.dept: r.avg_salary for r in spark.sql(sql).collect()}
    assert got == want and got
