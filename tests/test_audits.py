"""Hand-built cases of the library audits and of the library's history. All paths are made up for the tests."""

from datetime import datetime, timezone

from shelfsync.operators import audits, history, reports
from shelfsync.schemas import CATALOG_ITEMS, FILE_LISTING, LIBRARY_SNAPSHOTS, TORRENTS

ROOT = "/netdisk(acct01)/media"


def listing(spark, rows):
    """Rows of (store, path, size, inode, nlink)."""
    names = ["store", "path", "size_bytes", "inode", "nlink"]
    whole = [{f: None for f in FILE_LISTING.names} | {"device": 1, "is_dir": False} | dict(zip(names, r)) for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in FILE_LISTING.names) for r in whole], FILE_LISTING)


def snapshots(spark, rows):
    """Rows of (file, day, hour, path below the root, size)."""
    return spark.createDataFrame([(f, datetime(2024, 3, d, h, tzinfo=timezone.utc), f"{ROOT}/{p}", s) for f, d, h, p, s in rows],
                                 LIBRARY_SNAPSHOTS)


def test_a_file_that_returns_is_added_again(spark):
    rows = snapshots(spark, [(1, 1, 0, "a/x", 5), (2, 1, 0, "a/y", None), (2, 2, 0, "a/y", 7), (2, 2, 0, "a/y", 7),
                             (1, 4, 0, "b/x", 5), (2, 4, 0, "b/y", 8)])
    got = {(r.taken_at.day, r.file_id, r.change, r.old_size, r.size) for r in history.library_changes(rows).collect()}
    assert got == {(2, 1, "removed", 5, None), (4, 1, "added", None, 5), (4, 2, "moved", 7, 8)}


def test_a_section_that_disappears_shows_as_a_loss(spark):
    rows = snapshots(spark, [(1, 1, 1, "a/x", 50), (1, 1, 9, "a/x", 5), (2, 1, 9, "y", None), (2, 3, 0, "y", 4)])
    got = {(r.day.day, r.section, r.files, r.bytes, r.bytes_added) for r in history.storage_trend(rows).collect()}
    assert got == {(1, "a", 1, 5, None), (1, "", 1, 0, None), (3, "a", 0, 0, -5), (3, "", 1, 4, 4)}


def test_space_is_freed_only_when_every_link_goes(spark):
    torrents = spark.createDataFrame([tuple({"hash": h, "name": n, "save_path": "/dl/a/"}.get(f) for f in TORRENTS.names)
                                      for h, n in [("h1", "one"), ("h2", "two"), ("h3", "three"), ("h4", "on")]], TORRENTS)
    files = listing(spark, [("downloads", "/dl/a/one/f", 10, 1, 2), ("downloads", "/dl/a/two/f", 10, 1, 2),
                            ("downloads", "/dl/a/two/g", 7, 2, 2), ("staging", "/st/g", 7, 2, 2),
                            ("downloads", "/dl/a/three", 3, 3, 1)])
    got = {tuple(r) for r in audits.cleanup_space(torrents, torrents.select("hash").filter("hash <> 'h3'"), files).collect()}
    assert got == {("h1", 1, 10, 10), ("h2", 2, 17, 0), ("h4", 0, 0, 0)}


def test_gaps_are_runs_of_episodes_that_no_store_holds(spark):
    def episode(store, root, name):
        return store, f"{root}/a/b/t/{name}", None, None, None
    files = listing(spark, [episode("cloud", ROOT, "t S01E03.mkv"), episode("cloud", ROOT, "t S1E0.mkv"),
                            episode("staging", "/mnt/pool/dl/hlink", "t S01E4.MKV"), episode("cloud", ROOT, "t S01E07.mkv"),
                            episode("cloud", ROOT, "t S01E05.nfo"), episode("cloud", ROOT, "t S02E01.mkv")])
    got = {tuple(r) for r in audits.episode_gaps(files).collect()}
    assert got == {("a/b/t", 1, 1, 2, 2), ("a/b/t", 1, 5, 6, 2)}


def test_items_are_held_against_their_title_folder(spark):
    items = [("m1", "AB", 2020, "Movie", {"Tmdb": "7"}, "/x/A-B (2020) {tmdb=7}/"), ("m2", "A-B", None, "Movie", {"Tmdb": "8"}, "/x/A-B (2020) {tmdb=7}"),
             ("s1", "A-B", 2021, "Series", None, "/x/A-B (2020) {tmdb=7}"), ("s2", "A ", 2020, "Series", {"Tmdb": None}, "/x/A (2020) {tmdb=7}"),
             ("m3", "A", None, "Movie", None, "/x/A"), ("e1", "A", None, "Episode", None, "/x/A"), ("m4", "A", 2020, "Movie", {}, "/")]
    rows = spark.createDataFrame([(*i, 1, None) for i in items], CATALOG_ITEMS)
    assert {tuple(r) for r in audits.misnamed_items(rows).collect()} == {
        ("m2", "name", "AB", "A-B"), ("m2", "year", "2020", None), ("m2", "tmdb", "7", "8"), ("s1", "year", "2020", "2021"),
        ("s2", "name", "A", "A "), ("m3", "folder", None, "A"), ("m4", "folder", None, None)}


def test_forecast_adds_up_what_becomes_due(spark):
    big = 20 << 20
    files = spark.createDataFrame(
        [(False, "paused", "media", big, 9, 2, False), (False, "paused", "media", big, 5, 30, False), (False, "error", "media", big, None, 2, True),
         (False, "metadata", "sidecar", 5, 9, 2, False), (False, "paused", "media", 10 << 20, 9, 2, False),
         (True, "uploaded", "media", big, 9, 2, False), (False, "rescrape", "media", big, 9, 2, False)],
        "in_cloud boolean, state string, kind string, size_bytes long, effective_wait_hours long, age_hours long, exhausted boolean")
    accounts = spark.createDataFrame([("b", "/netdisk(acct01)", 1), ("a", "/netdisk(acct01)", big), ("0", "/other", 5)],
                                     "account_id string, root string, free_bytes long")
    now = 2 * big + (10 << 20) + 5
    got = sorted(tuple(r) for r in reports.upload_forecast(files, accounts).collect())
    assert got == [(0, 4, now, now, big - now), (7, 1, big, now + big, -now)]
    assert {r.free_after for r in reports.upload_forecast(files, accounts.filter("root = '/other'")).collect()} == {None}
