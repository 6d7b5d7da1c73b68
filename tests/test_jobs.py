"""Batch jobs write one copy per run, carry the ledger over and honour their switches."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from shelfsync.schemas import FILE_LISTING
from shelfsync.sources.ledger import ledger_carry_over, read_ledger


def _count(spark, path, run_id):
    return spark.read.parquet(path).filter(F.col("run_id") == run_id).count()


def test_only_the_ledger_version_that_is_read_is_judged(spark):
    rows = [("r1", "/a", -1, None), ("r2", "/a", 1, 5), ("r3", "/a", None, 5)]
    versions = spark.createDataFrame(rows, "run_id string, cloud_path string, process_count long, wait_hours long")
    assert [tuple(r) for r in ledger_carry_over(versions, "r3").collect()] == [("/a", 1, 5, "r2")]
    assert ledger_carry_over(versions, "r1").count() == 0
    with pytest.raises(Exception, match="corrupt retry ledger version r3"):
        ledger_carry_over(versions, "r4").collect()


def test_absent_ledger_reads_empty(spark):
    assert read_ledger(spark, os.path.join(tempfile.mkdtemp(), "none")).count() == 0


def test_import_json_ledger(spark):
    import json
    from shelfsync.sources.ledger import import_json_ledger
    folder = tempfile.mkdtemp(prefix="ledger-json-")
    # A made-up ledger document with two queued files.
    doc = {"/netdisk(acct01)/media/剧集/国产/长河 (2021) {tmdb=22}/长河 S01E01.mkv": {"process_count": 2,
                                                                               "upload_time": 12},
           "/netdisk(acct01)/media/电影/A (2020) {tmdb=1}/A.mkv": {"process_count": 0, "upload_time": 8}}
    good = os.path.join(folder, "media.json")
    with open(good, "w", encoding="utf-8") as f:
        json.dump(doc, f, ensure_ascii=False, indent=4)
    rows = {r["cloud_path"]: (r["process_count"], r["wait_hours"], r["run_id"])
            for r in import_json_ledger(spark, good, "r0").collect()}
    assert rows == {k: (v["process_count"], v["upload_time"], "r0") for k, v in doc.items()}
    broken = os.path.join(folder, "broken.json")
    with open(broken, "w", encoding="utf-8") as f:
        f.write('{"/a.mkv": {"process_count": 1, ')
    with pytest.raises(Exception):
        import_json_ledger(spark, broken, "r0").collect()


def test_read_json_snapshot(spark):
    import json
    from shelfsync.sources.snapshots import read_snapshot
    folder = tempfile.mkdtemp(prefix="snapshot-json-")
    path = os.path.join(folder, "categories.json")
    with open(path, "w", encoding="utf-8") as f:
        for c in ("keep", "已上传可删-2020-国产-山海"):
            f.write(json.dumps({"category": c, "save_path": None}, ensure_ascii=False) + "\n")
    df = read_snapshot(spark, "torrent_categories", path, fmt="json")
    assert sorted(r["category"] for r in df.collect()) == ["keep", "已上传可删-2020-国产-山海"]
    with pytest.raises(ValueError):
        read_snapshot(spark, "torrent_categories", path, fmt="xml")


def test_read_listing_walks_a_tree(spark):
    from shelfsync.sources.listing import read_listing
    # A made-up staging tree with a hard-linked download and a symlink.
    base = tempfile.mkdtemp(prefix="listing-")
    stage = os.path.join(base, "hlink")
    dl = os.path.join(base, "qb")
    os.makedirs(os.path.join(stage, "电影", "A (2020) {tmdb=1}"))
    os.makedirs(os.path.join(dl, "A.2020.Release"))
    movie = os.path.join(dl, "A.2020.Release", "A.mkv")
    with open(movie, "wb") as f:
        f.write(b"x" * 100)
    staged = os.path.join(stage, "电影", "A (2020) {tmdb=1}", "A (2020) {tmdb=1}.mkv")
    os.link(movie, staged)
    os.symlink(staged, os.path.join(stage, "电影", "link.mkv"))
    rows = {r["path"]: r for r in read_listing(spark, {"staging": stage, "downloads": dl}).collect()}
    deep = read_listing(spark, {"staging": stage, "downloads": dl}, share=1).collect()
    assert sorted(r["path"] for r in deep) == sorted(rows)
    assert len(rows) == 8
    assert rows[staged]["size_bytes"] == 100 and rows[staged]["nlink"] == 2
    assert rows[staged]["inode"] == rows[movie]["inode"] and rows[staged]["device"] == rows[movie]["device"]
    assert rows[os.path.join(stage, "电影", "link.mkv")]["is_symlink"]
    assert rows[os.path.join(stage, "电影", "link.mkv")]["link_target"] == staged
    assert rows[stage]["is_dir"] and rows[stage]["store"] == "staging"
    assert rows[movie]["store"] == "downloads"


def test_read_listing_spreads_one_large_folder(spark):
    from shelfsync.sources.listing import _walk, read_listing
    base = tempfile.mkdtemp(prefix="listing-")
    hot = os.path.join(base, "a", "b")
    for i in range(40):
        os.makedirs(os.path.join(hot, f"t{i}", "s"))
        for j in range(5):
            open(os.path.join(hot, f"t{i}", "s", f"f{j}"), "w").close()
    expected = {base} | {os.path.join(folder, n) for folder, dirs, files in os.walk(base) for n in dirs + files}
    got = read_listing(spark, {"staging": base}, share=30)
    assert sorted(r["path"] for r in got.collect()) == sorted(expected)
    assert got.schema.names == FILE_LISTING.names and got.select("scanned_at").distinct().count() == 1
    rows = list(_walk(iter([("staging", base)]), {base}, 30))
    assert sum(not r[-1] for r in rows) <= 36 and sum(r[-1] for r in rows) >= 10
    assert read_listing(spark, {}).count() == 0


def test_read_listing_refuses_a_missing_store(spark):
    from shelfsync.sources.listing import read_listing
    base = tempfile.mkdtemp(prefix="listing-")
    with pytest.raises(Exception, match="No such file"):
        read_listing(spark, {"staging": base, "cloud": os.path.join(base, "gone")}).count()
