import datetime as dt
import os

import pytest

from chanscope import schemas
from chanscope.session import fresh_folder
from chanscope.sources import folders
from chanscope.sources.curated import read_curated, write_curated

D = dt.date
PARTS = ["channel_name", "published_month"]

# Names made up for the test: characters that folder names escape, and values without a folder name.
NAMES = ["a/b=c", "100% \"#?*\"", "[x]{y}^\\:'", "tab\tline\nend", "சேனல் 日本", " outer ", None]


@pytest.fixture(autouse=True)
def many(monkeypatch):
    """One folder counts as many, so that small tables are read as large ones."""
    monkeypatch.setattr(folders, "LISTED", 0)


def monthly(spark, names=NAMES, views=5):
    rows = [(n, f"UU{i % 2}" if i else None, 202401 + i % 3, views, None, 0, i) for i, n in enumerate(names)]
    return rows, spark.createDataFrame(rows, schemas.CHANNEL_MONTHLY)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_both_readers_see_what_was_written(spark):
    rows, df = monthly(spark)
    out = fresh_folder(spark, "folders-test")
    write_curated(df, out, PARTS)
    assert found(read_curated(spark, out, schemas.CHANNEL_MONTHLY, PARTS)) == sorted(rows, key=str)
    assert found(read_curated(spark, out, schemas.CHANNEL_MONTHLY)) == sorted(rows, key=str)


def test_many_folders_need_no_process_each_and_no_listing(spark):
    _, df = monthly(spark)
    out = fresh_folder(spark, "folders-test")
    write_curated(df, out, PARTS)
    # Hadoop's local file system puts a checksum file beside each one that it creates.
    names = [n for _, _, files in os.walk(out.removeprefix("file:")) for n in files]
    assert names and not [n for n in names if n.endswith(".crc")]
    # Spark's reader keeps all files of a table in memory.
    assert read_curated(spark, out, schemas.CHANNEL_MONTHLY, PARTS).inputFiles() == []


@pytest.mark.parametrize("replace_all", [True, False])
def test_a_rerun_replaces_what_it_holds(spark, replace_all):
    first, df = monthly(spark)
    out = fresh_folder(spark, "folders-test")
    write_curated(df, out, PARTS)
    again, part = monthly(spark, NAMES[:2], views=9)
    write_curated(part, out, PARTS, replace_all=replace_all)
    want = again if replace_all else again + first[2:]
    assert found(read_curated(spark, out, schemas.CHANNEL_MONTHLY, PARTS)) == sorted(want, key=str)
    assert not [n for n in os.listdir(os.path.dirname(out.removeprefix("file:")))
                if n.startswith("_folders-test")]


def test_empty_table(spark):
    out = fresh_folder(spark, "folders-test")
    write_curated(spark.createDataFrame([], schemas.CHANNEL_MONTHLY), out, PARTS)
    assert found(read_curated(spark, out, schemas.CHANNEL_MONTHLY, PARTS)) == []
