"""Hand-built cases and whole decision tables for the operators.

Every input here is made up for the test: invented paths, titles, trackers and tasks.
"""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfsync.functions import paths as P
from shelfsync.functions.text import duration_text, readable_size
from shelfsync.operators import catalog as cat
from shelfsync.operators import inventory as inv
from shelfsync.operators import links as lk
from shelfsync.operators import torrents as tr
from shelfsync.operators import uploads as up
from shelfsync.policy import GIB
from shelfsync.schemas import FILE_LISTING, TORRENTS


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_readable_size(spark):
    df = _one_col(spark, [None, -1, 0, 1, 1024, 1025, 1152, 1024 ** 2, 1024 ** 2 + 1, 5 * GIB + 123], "n long")
    got = [r[0] for r in df.select(readable_size(F.col("n"))).collect()]
    assert got == [None, "0 B", "0 B", "1.00 B", "1024.00 B", "1.00 KB", "1.12 KB", "1024.00 KB", "1.00 MB",
                   "5.00 GB"]


def test_duration_text(spark):
    df = _one_col(spark, [0, 59, 3601, 90000, 3660], "s long")
    got = [r[0] for r in df.select(duration_text(F.col("s"))).collect()]
    assert got == ["0秒", "59秒", "1小时 1秒", "25小时", "1小时 1分钟"]


def test_extension_rules(spark):
    df = _one_col(spark, ["a.mkv", ".nfo", "A.MKV", "noext", "a.b.!qB", "x..srt", "a."], "name string")
    got = [r[0] for r in df.select(P.ext_of(F.col("name"))).collect()]
    assert got == ["mkv", None, "mkv", None, "!qb", "srt", ""]


def test_strip_and_swap_root(spark):
    df = _one_col(spark, ["/r/a/b.c.mkv", "/r/a/.nfo", "/r/a/noext", "/x/r/a.mkv", "/r2/a.mkv"], "p string")
    got = df.select(P.strip_ext(F.col("p")), P.swap_root(F.col("p"), "/r", "/new")).collect()
    assert [tuple(r) for r in got] == [
        ("/r/a/b.c", "/new/a/b.c.mkv"), ("/r/a/.nfo", "/new/a/.nfo"), ("/r/a/noext", "/new/a/noext"),
        ("/x/r/a", None), ("/r2/a", None)]


def test_audit_names(spark):
    names = ["poster.jpg", "season01-poster.jpg", "长河 S01E01.mkv", "River S01E01.mkv", "长河 s01e01.mkv",
             "山海 (2020) {tmdb=11}.mkv", "movie.mkv", "没有标记.mkv", "poster.jpg\n"]
    got = inv.audit_names(_one_col(spark, names, "name string")).collect()
    assert [(r["meta_name"], r["name_ok"]) for r in got] == [
        (True, False), (False, False), (False, True), (False, False), (False, False),
        (False, True), (True, False), (False, False), (False, False)]


def test_extract_titles(spark):
    folders = ["山海 (2020) {tmdb=11}", "长-河 (2021) [tmdbid-22]", "无年份", "河(2019){tmdb=5} 附加",
               "Tail(2018)  [tmdb=7}", "Case (2018) {TMDB=7}"]
    df = spark.createDataFrame([(f, False) for f in folders], "title_folder string, meta_name boolean")
    got = [tuple(r) for r in inv.extract_titles(df).select("title_raw", "title", "year", "tmdb_id").collect()]
    assert got == [("山海", "山海", "2020", "11"), ("长-河", "长河", "2021", "22"), (None, None, None, None),
                   ("河", "河", "2019", "5"), ("Tail", "Tail", "2018", "7"), (None, None, None, None)]
    skipped = inv.extract_titles(spark.createDataFrame([(folders[0], True)], "title_folder string, meta_name boolean"))
    assert skipped.select("title").first()[0] is None


def test_group_and_size_waits(spark):
    df = _one_col(spark, ["x-CHD-ADE.mkv", "a.CMCT.ADE.mkv", "plain.mkv", "lower-cmct.mkv"], "name string")
    got = [tuple(r) for r in up.attach_group_wait(df).select("release_group", "group_wait_hours").collect()]
    assert got == [("ADE", 5), ("CMCT", 8), (None, None), (None, None)]
    sizes = _one_col(spark, [0, GIB, GIB + 1, 5 * GIB, 900 * GIB + 1, 10_001 * GIB, None], "b long")
    waits = [r[0] for r in sizes.select(up.size_wait(F.col("b"))).collect()]
    assert waits == [1, 1, 3, 3, 100, 100, None]


LEDGER_CASES = [
    # status, in_cloud, earlier (count, wait) or None, base -> next_count, next_wait, effective, exhausted
    ("Transfer", False, None, 6, (0, 6, 6, False)),
    ("Transfer", False, (5, 100), 6, (6, 104, 104, False)),
    ("Transfer", False, (6, 20), 6, (6, 20, None, True)),
    ("Inqueue", False, (0, 101), 6, (0, 101, None, True)),
    ("Transfer", True, (2, 10), 6, (3, 14, 14, False)),
    ("Pause", True, (2, 10), 6, (None, None, 10, False)),
    ("Pause", False, (2, 10), 6, (2, 10, 10, False)),
    ("Pause", False, None, 6, (None, None, 6, False)),
    ("Finish", True, (6, 20), 6, (None, None, 20, False)),
    (None, False, None, 3, (None, None, 3, False)),
]


def test_advance_ledger_decision_table(spark):
    rows = [(f"/c/{i}", st, cl, base, 10) for i, (st, cl, _, base, _) in enumerate(LEDGER_CASES)]
    files = spark.createDataFrame(rows, "cloud_path string, status string, in_cloud boolean, wait_hours long, "
                                        "age_hours long")
    ledger = spark.createDataFrame([(f"/c/{i}", c[0], c[1]) for i, (_, _, c, _, _) in enumerate(LEDGER_CASES)
                                    if c is not None], "cloud_path string, process_count long, wait_hours long")
    out = {r["cloud_path"]: r for r in up.advance_ledger(files, ledger).collect()}
    for i, (_, _, _, _, want) in enumerate(LEDGER_CASES):
        r = out[f"/c/{i}"]
        assert (r["next_count"], r["next_wait"], r["effective_wait_hours"], r["exhausted"]) == want, i
        assert r["allow"] == (None if want[2] is None else 10 >= want[2])


CONTROL_CASES = [
    # state, status, allow, program_type -> action, counter, new_state
    ("rescrape", "Transfer", True, "Movie", ("cancel_purge", "scrap", "rescrape")),
    ("finishing", "Finish", False, "Movie", ("none", None, "uploaded")),
    ("error", "Error", True, "Movie", ("requeue_pause", "error", "paused")),
    ("fatal", "FatalError", False, "Series", ("requeue_pause", "error", "fatal")),
    ("transferring", "Transfer", True, "Movie", ("requeue_pause", "pause", "paused")),
    ("paused", "Pause", True, "Movie", ("resume", "resume", "preprocessing")),
    ("waiting", "WaitingforPreprocessing", True, "Movie", ("none", None, "waiting")),
    ("queued", "Inqueue", False, "Movie", ("requeue_pause", "reload", "paused")),
    ("preprocessing", "Preprocessing", False, "Movie", ("pause", "pause", "paused")),
    ("paused", "Pause", False, "Movie", ("none", None, "paused")),
    ("metadata", "Transfer", False, "Movie", ("requeue_pause", "reload", "metadata")),
    ("not_uploaded", "Mystery", None, "Movie", ("none", None, "not_uploaded")),
]


def test_upload_control_decision_table(spark):
    rows = [(f"/s/{i}", st, status, allow, pt, "上传进行中-2020-国产-山海") for i, (st, status, allow, pt, _)
            in enumerate(CONTROL_CASES)]
    df = spark.createDataFrame(rows, "path string, state string, status string, allow boolean, "
                                     "program_type string, label string")
    out = {r["path"]: r for r in up.plan_upload_control(df).collect()}
    for i, (_, _, _, _, want) in enumerate(CONTROL_CASES):
        r = out[f"/s/{i}"]
        assert (r["action"], r["counter"], r["new_state"]) == want, i
    assert out["/s/4"]["new_label"] == "上传暂停中-2020-国产-山海"
    assert out["/s/3"]["new_label"] == "上传进行中-2020-国产-山海"


def test_label_files(spark):
    base = dict(meta_name=False, name_ok=True, in_cloud=False, task_seq=None, status=None,
                program_type="Movie", title="山海", title_raw="山-海", year="2020", subtype="国产")
    cases = [dict(meta_name=True), dict(name_ok=False), dict(in_cloud=True), dict(task_seq=1, status="Pause"),
             dict(task_seq=2, status="Odd"), dict(), dict(program_type="Series", year=None),
             dict(subtype="Foreign Films")]
    schema = ("meta_name boolean, name_ok boolean, in_cloud boolean, task_seq long, status string, "
              "program_type string, title string, title_raw string, year string, subtype string")
    rows = [tuple({**base, **c}[k] for k in base) for c in cases]
    got = [(r["state"], r["label"]) for r in up.label_files(spark.createDataFrame(rows, schema)).collect()]
    assert got == [
        ("metadata", "元数据"), ("rescrape", "请重新刮削-2020-国产-山海"), ("uploaded", "已上传可删-2020-国产-山海"),
        ("paused", "上传暂停中-2020-国产-山海"), ("not_uploaded", "文件未上传-2020-国产-山海"),
        ("not_uploaded", "文件未上传-2020-国产-山海"), ("not_uploaded", "文件未上传-none-国产-山-海"),
        ("not_uploaded", "文件未上传-2020-foreignfilms-山海")]


def test_rollup_torrent_state(spark):
    rows = [
        ("t1", "uploaded", "已上传可删-2020-国产-a"), ("t1", "paused", "上传暂停中-2020-国产-a"),
        ("t2", "uploaded", "已上传可删-2020-国产-b"), ("t2", "metadata", "元数据"),
        ("t3", "error", "上传失败了-2020-国产-c"), ("t3", "fatal", "上传出错了-2020-国产-c"),
        ("t4", "uploaded", "已上传可删-2020-国产-d"), ("t4", "uploaded", "已上传可删-2020-国产-d"),
    ]
    df = spark.createDataFrame(rows, "torrent_name string, state string, label string")
    got = {r["torrent_name"]: (r["label"], r["files"]) for r in tr.rollup_torrent_state(df).collect()}
    assert got == {"t1": ("暂停,有删-2020-国产-a", 2), "t2": ("有删-2020-国产-b", 2),
                   "t3": ("-2020-国产-c", 2), "t4": ("已上传可删-2020-国产-d", 2)}


def _torrents(spark, rows):
    full = []
    for r in rows:
        d = dict(hash=None, name="n", category=None, tags="", tracker="", magnet_uri="", size=0, seeding_time=0,
                 progress=0.0, state="x", state_group="seeding", added_on=datetime(2024, 1, 1), save_path="/",
                 trackers=[])
        d.update(r)
        full.append(tuple(d[f.name] for f in TORRENTS.fields))
    return spark.createDataFrame(full, TORRENTS)


def test_plan_retention(spark):
    cat = "已上传可删-2020-国产-山海"
    df = _torrents(spark, [
        dict(hash="h1", category=cat, tracker="https://t.chdbits.example/a", seeding_time=518_399),
        dict(hash="h2", category=cat, tracker="https://t.chdbits.example/a", seeding_time=518_400),
        dict(hash="h3", category="已上传可删-2020-外国-river"),
        dict(hash="h4", category="已上传可删-2020-外国-1917"),
        dict(hash="h5", category="已上传可删-2020-外国-river河"),
        dict(hash="h6", category="已上传可删-2020"),
        dict(hash="h7", category="有删,暂停-2020-国产-山海"),
        dict(hash="h8", category=cat, state_group="downloading"),
        dict(hash="h9", category=cat, magnet_uri="magnet:?tr=btschool", seeding_time=5 * 86400 - 1),
    ])
    got = {r["hash"]: r["decision"] for r in tr.plan_retention(df).collect()}
    assert got == {"h1": "hold", "h2": "delete", "h3": "suspect", "h4": "delete", "h5": "delete",
                   "h6": "suspect", "h9": "hold"}


def test_plan_dead_torrents(spark):
    def t(*msgs):
        return [dict(url="u", msg=m, status=1) for m in msgs]

    df = _torrents(spark, [
        dict(hash="d1", state_group="downloading", trackers=t("ok", "Banned"), size=3 * GIB + 5, progress=0.12345),
        dict(hash="d2", state_group="downloading", trackers=t("Banned", "ok")),
        dict(hash="d3", state_group="downloading", trackers=[]),
        dict(hash="d4", state_group="downloading", trackers=t(None)),
        dict(hash="d5", state_group="seeding", trackers=t("Banned")),
        dict(hash="d6", state_group="downloading", trackers=t("种子已被重新打包")),
        dict(hash="d7", state_group="downloading", trackers=t("BANNED")),
    ])
    got = {r["hash"]: (r["size_gib"], r["progress_pct"]) for r in tr.plan_dead_torrents(df).collect()}
    assert got == {"d1": (3, 12.35), "d6": (0, 0.0)}


def test_unrecognized_and_unused(spark):
    df = _torrents(spark, [dict(hash="a", category=None), dict(hash="b", category=""),
                           dict(hash="c", category="  "), dict(hash="d", category="", state_group="other"),
                           dict(hash="e", category="keep"), dict(hash="f", category="gone")])
    assert {r["hash"] for r in tr.unrecognized_torrents(df).collect()} == {"a", "b"}
    cats = spark.createDataFrame([("keep",), ("gone",), ("never",), ("  ",)], "category string")
    removed = spark.createDataFrame([("f",)], "hash string")
    assert {r[0] for r in tr.unused_categories(cats, df, removed).collect()} == {"gone", "never"}


def _scan(spark, paths):
    rows = []
    for i, (store, path, is_dir) in enumerate(paths):
        rows.append((path, store, 10, datetime(2024, 1, 1), i + 1, 1, 1, 0, 0, 0, is_dir, False, None,
                     datetime(2024, 3, 1)))
    return inv.scan_inventory(spark.createDataFrame(rows, FILE_LISTING))


def test_link_tree_diffs(spark):
    c, s, m = "/netdisk(acct01)/media", "/mnt/pool/link/strm", "/mnt/pool/link/slink"
    scan = _scan(spark, [
        ("cloud", f"{c}/电影/A/a.mkv", False), ("cloud", f"{c}/电影/A/a.mp4", False),
        ("cloud", f"{c}/电影/A/a.nfo", False), ("cloud", f"{c}/电影/A/x.exe", False),
        ("cloud", f"{c}/电影/A/x.exe", False), ("cloud", f"{c}/电影/A", True),
        ("strm", f"{s}/电影/A/x.exe", False), ("symlink", f"{m}/电影/A/x.exe", False),
        ("symlink", f"{m}/电影/A/a.nfo", False),
    ])
    strm = {r["source"].rsplit("/", 1)[1]: (r["action"], r["target"], r["payload"])
            for r in lk.plan_strm_sync(scan, "http://gw/d").collect()}
    assert strm == {
        "a.mkv": ("create", f"{s}/电影/A/a.strm", "http://gw/d/电影/A/a.mkv"),
        "a.mp4": ("skip", f"{s}/电影/A/a.strm", "http://gw/d/电影/A/a.mp4"),
        "a.nfo": ("copy", f"{s}/电影/A/a.nfo", None),
        "x.exe": ("error", f"{s}/电影/A/x.exe", None),
    }
    slink = {r["source"].rsplit("/", 1)[1]: (r["action"], r["link_to"])
             for r in lk.plan_symlink_sync(scan).collect()}
    assert slink == {"a.mkv": ("create", "/mnt/pool/netdisk/media/电影/A/a.mkv"),
                     "a.mp4": ("create", "/mnt/pool/netdisk/media/电影/A/a.mp4"),
                     "a.nfo": ("skip", None), "x.exe": ("skip", None)}
    with pytest.raises(ValueError):
        lk.full_link_sync(scan, "mirror", "http://gw/d")


def test_sanitize_names(spark):
    long_stem = "长" * 300
    scan = _scan(spark, [("cloud", "/netdisk(acct01)/media/a/ok.MKV", False),
                         ("cloud", f"/netdisk(acct01)/media/a/{long_stem}.MKV", False),
                         ("cloud", f"/netdisk(acct01)/media/a/{long_stem}.zzz", False),
                         ("cloud", "/netdisk(acct01)/media/a/back\\slash.srt", False)])
    cloud = inv.accepted(scan, "cloud", files_only=True).select("path")
    got = {r["path"].rsplit("/", 1)[1]: (r["target_name"], r["changed"])
           for r in inv.sanitize_names(cloud).collect()}
    assert got["ok.MKV"] == ("ok.MKV", False)
    assert got[f"{long_stem}.MKV"] == ("长" * 245 + ".mkv", True)
    assert got[f"{long_stem}.zzz"] == (f"{long_stem}.zzz", False)
    assert got["back\\slash.srt"] == ("backxdslash.srt", True)


def test_folder_sizes_spread_to_ancestors(spark):
    h = "/mnt/pool/dl/hlink"
    scan = _scan(spark, [("staging", f"{h}/a/b/c/d/f1.mkv", False), ("staging", f"{h}/a/b/c/d/f2.mkv", False),
                         ("staging", f"{h}/a/b/c/e/f3.mkv", False), ("staging", f"{h}/a/b/c/e", True)])
    got = {r["folder"]: (r["total_bytes"], r["files"]) for r in inv.folder_sizes(scan, stores=("staging",)).collect()}
    assert got == {h: (30, 3), f"{h}/a": (30, 3), f"{h}/a/b": (30, 3), f"{h}/a/b/c": (30, 3),
                   f"{h}/a/b/c/d": (20, 2), f"{h}/a/b/c/e": (10, 1)}


def test_scan_inventory_reasons(spark):
    h = "/mnt/pool/dl/hlink"
    rows = [
        (f"{h}/a/b/c/d/ok.mkv", "staging", 1, datetime(2024, 1, 1), 1),
        (f"{h}/a/b/shallow.mkv", "staging", 1, datetime(2024, 1, 1), 2),
        (f"{h}/a/b/c/d/future.mkv", "staging", 1, datetime(2025, 1, 1), 3),
        (f"{h}/a/b/c/d/gone.mkv", "staging", None, None, None),
        ("/elsewhere/x", "attic", 1, datetime(2024, 1, 1), 4),
    ]
    full = [(p, s, b, t, i, 1, 1, 0, 0, 0, False, False, None, datetime(2024, 3, 1)) for p, s, b, t, i in rows]
    df = spark.createDataFrame(full + full[:1], FILE_LISTING)
    got = {r["path"].rsplit("/", 1)[1]: r["reject_reason"] for r in inv.scan_inventory(df).collect()}
    assert got == {"ok.mkv": None, "shallow.mkv": "too_shallow", "future.mkv": "future_mtime",
                   "gone.mkv": "stat_failed", "x": "bad_store"}



def test_orphan_links(spark):
    c, s, m = "/netdisk(acct01)/media", "/mnt/pool/link/strm", "/mnt/pool/link/slink"
    rows = []
    # Made-up trees: one title still in the cloud, one whose source is gone, one dangling symlink.
    entries = [
        ("cloud", f"{c}/电影/A/a.mkv", False, None), ("cloud", f"{c}/电影/A/a.nfo", False, None),
        ("strm", f"{s}/电影/A/a.strm", False, None), ("strm", f"{s}/电影/A/a.nfo", False, None),
        ("strm", f"{s}/电影/B/b.strm", False, None),
        ("symlink", f"{m}/电影/A/a.mkv", True, "/mnt/pool/netdisk/media/电影/A/a.mkv"),
        ("symlink", f"{m}/电影/B/b.mkv", True, "/mnt/pool/netdisk/media/电影/B/b.mkv"),
        ("symlink", f"{m}/电影/A/a.nfo", True, "/mnt/pool/netdisk/media/电影/A/old.nfo"),
        ("symlink", f"{m}/电影/A", False, None),
    ]
    for i, (store, path, link, target) in enumerate(entries):
        rows.append((path, store, 10, datetime(2024, 1, 1), i + 1, 1, 1, 0, 0, 0, path.endswith("/A"), link, target,
                     datetime(2024, 3, 1)))
    scan = inv.scan_inventory(spark.createDataFrame(rows, FILE_LISTING))
    got = {(r["store"], r["path"].rsplit("/", 2)[1] + "/" + r["path"].rsplit("/", 1)[1]): r["reason"]
           for r in lk.orphan_links(scan).collect()}
    assert got == {("strm", "B/b.strm"): "no_source", ("symlink", "B/b.mkv"): "no_source",
                   ("symlink", "A/a.nfo"): "dangling"}


def test_orphan_links_derives_each_target_once(spark):
    scan = _scan(spark, [("cloud", "/netdisk(acct01)/media/A/a.mkv", False), ("strm", "/mnt/pool/link/strm/A/a.strm", False)])
    plan = lk.orphan_links(scan)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" in plan
    # A filter that holds the rule for a target would apply it to every cloud file once more.
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_" in line]


def test_plan_cleanup_prunes_only_emptied_parents(spark):
    h = "/mnt/pool/dl/hlink/电影/国产/T"
    scan = _scan(spark, [
        ("staging", f"{h}/A/f1.mkv", False), ("staging", f"{h}/A/f2.mkv", False), ("staging", f"{h}/A", True),
        ("staging", f"{h}/U/g.mkv", False), ("staging", f"{h}/U", True),
        ("staging", f"{h}/V/h.mkv", False), ("staging", f"{h}/V/sub", True), ("staging", f"{h}/V", True),
    ])
    uploaded = spark.createDataFrame([(f"{h}/A/f1.mkv",), (f"{h}/A/f2.mkv",), (f"{h}/U/g.mkv",), (f"{h}/V/h.mkv",)],
                                     "path string")
    links = spark.createDataFrame([(f"{h}/A/f1.mkv", "create"), (f"{h}/A/f2.mkv", "error"), (f"{h}/U/g.mkv", "skip"),
                                   (f"{h}/V/h.mkv", "create")], "path string, action string")
    purge = spark.createDataFrame([], "store string, target string")
    got = {(r["kind"], r["target"].rsplit("/", 2)[1] + "/" + r["target"].rsplit("/", 1)[1])
           for r in lk.plan_cleanup(uploaded, links, purge, scan).collect()}
    assert got == {("file", "A/f1.mkv"), ("file", "U/g.mkv"), ("file", "V/h.mkv"), ("folder", "T/U")}


def test_store_filter_and_columns_reach_the_scan(spark, sf001):
    from shelfsync import queries as Q
    plan = Q.section_state_summary(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(store,staging)" in plan and "EqualTo(store,cloud)" in plan
    listing_scans = [line for line in plan.splitlines() if "file_listing" in line and "FileScan" in line]
    assert listing_scans and all("uid" not in line and "link_target" not in line for line in listing_scans)


def test_an_unplanned_file_claims_no_pointer(spark):
    c = "/netdisk(acct01)/media/电影/A"
    scan = _scan(spark, [("cloud", f"{c}/a.strm", False), ("cloud", f"{c}/a.ts", False)])
    got = {r["source"].rsplit("/", 1)[1]: r["action"] for r in lk.plan_strm_sync(scan, "http://gw/d").collect()}
    assert got == {"a.strm": "error", "a.ts": "create"}


def test_a_rejected_entry_keeps_its_folder(spark):
    h = "/mnt/pool/dl/hlink/电影/国产/T/A"
    rows = [(f"{h}/f.mkv", datetime(2024, 1, 1)), (f"{h}/later.mkv", datetime(2025, 1, 1))]
    scan = inv.scan_inventory(spark.createDataFrame(
        [(p, "staging", 1, t, i, 1, 1, 0, 0, 0, False, False, None, datetime(2024, 3, 1)) for i, (p, t) in enumerate(rows)],
        FILE_LISTING))
    uploaded = spark.createDataFrame([(f"{h}/f.mkv",)], "path string")
    links = spark.createDataFrame([(f"{h}/f.mkv", "create")], "path string, action string")
    cleanup = lk.plan_cleanup(uploaded, links, spark.createDataFrame([], "store string, target string"), scan)
    assert [r["kind"] for r in cleanup.collect()] == ["file"]


def test_refresh_tiers_hold_for_each_item_type(spark):
    items = spark.createDataFrame([(t, "山海", "2020", None, "国产", "/l/tv/山海") for t in ("Movie", "Series")],
                                  "item_type string, name string, year string, tmdb_id string, subtype string, link_path string")
    catalog = spark.createDataFrame([("m1", "山海", 2020, "Movie", {}, 1), ("m2", "山海", 2019, "Movie", {"Tmdb": "1"}, 2)],
                                    "item_id string, name string, production_year int, item_type string, provider_ids map<string,string>, item_seq long")
    libraries = spark.createDataFrame([("lib", 1, [{"path": "/l/tv"}])], "library_id string, library_seq long, sub_folders array<struct<path:string>>")
    targets = cat.resolve_refresh_targets(items, cat.match_movies(items, catalog), cat.match_series(items, catalog), libraries)
    assert {(r["target"], r["tier"]) for r in targets.collect()} == {("m1", "item"), ("lib", "library_ancestor")}


def test_the_reconcile_plan_does_not_contradict_itself(spark, sf001):
    from shelfsync import queries as Q
    plan = Q.write_action_plan(spark, sf001).checkpoint()
    rows = {a: {r["target"]: r["source"] for r in plan.filter(F.col("action") == a).collect()}
            for a in ("create", "delete", "delete_torrent", "set_category")}
    purged = {(r["store"], r["target"]) for r in plan.filter("action = 'purge'").collect()}
    sources = {s.replace("http://media-gateway.local/d/media", "/mnt/pool/netdisk/media") for s in rows["create"].values()}
    assert rows["create"] and not {("mount", s) for s in sources} & purged
    assert not {("staging", t) for t in rows["delete"]} & purged
    assert all("可删" in rows["set_category"].get(t, "可删") for t in rows["delete_torrent"])
    assert all(s.startswith("http://") for t, s in rows["create"].items() if t.endswith(".strm"))
    phase = {r["action"]: r["phase"] for r in plan.select("action", "phase").distinct().collect()}
    assert phase.get("cancel_purge", 0) < phase["purge"] < phase["create"]


def test_tasks_that_contain_a_cloud_path(spark):
    root, rng = "/netdisk(acct01)/media", random.Random(3)
    def tail():
        return "".join(rng.choice("ab/é𝄞") for _ in range(rng.randint(0, 5)))
    paths = [root + "/" + tail() for _ in range(60)] + [root]
    def text():
        return rng.choice([None, "", tail(), "/x" + rng.choice(paths) + tail(), rng.choice(paths) + rng.choice(paths)])
    tasks = [(i, text(), text(), rng.choice(["Pause", None])) for i in range(80)]
    first = {p: next(((i, status) for i, a, b, status in tasks if p in (a or "") or p in (b or "")), (None, None)) for p in paths}
    got = up.attach_upload_status(
        spark.createDataFrame([(p,) for p in paths], "cloud_path string"),
        spark.createDataFrame(tasks, "task_seq long, source_path string, dest_path string, status string"), match="contains").collect()
    assert len(got) == len(paths) and {r.cloud_path: (r.task_seq, r.status) for r in got} == first
    assert len(set(first.values())) > 5


def test_a_run_writes_only_what_its_plans_read(spark):
    from types import SimpleNamespace

    from shelfsync.plans.reconcile import ReconcileRun
    snap = SimpleNamespace(spark=spark, file_listing=spark.createDataFrame([], FILE_LISTING))
    with ReconcileRun(snap, materialize=True) as run:
        assert run.scan.columns == inv.SCAN_COLUMNS


def test_path_rules_agree_with_patterns(spark):
    rng = random.Random(5)
    p = F.col("p")
    df = spark.createDataFrame([("".join(rng.choice("a./B\n字𝄞") for _ in range(rng.randint(0, 8))),) for _ in range(3000)]
                               + [(None,)], "p string")
    patterns = [
        (P.parent_of(p), F.regexp_extract(p, r"(?s)^(.*)/[^/]*$", 1)),
        (P.ext_of(p), F.when(p.rlike(r"(?s)^.+\.[^.]*$"), F.lower(F.regexp_extract(p, r"(?s)^.+\.([^.]*)$", 1)))),
        (P.strip_ext(p), F.regexp_replace(p, r"(?s)(/[^/]*?[^/])\.[^./]*$", "$1")),
    ]
    for rule, pattern in patterns:
        assert df.filter(~rule.eqNullSafe(pattern)).count() == 0
