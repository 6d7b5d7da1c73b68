"""Declared schemas of every input table; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, MapType,
    StringType, StructField, StructType, TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FILE_LISTING = _s(
    ("path", StringType()), ("store", StringType()), ("size_bytes", LongType()),
    ("mtime", TimestampType()), ("inode", LongType()), ("device", LongType()),
    ("nlink", LongType()), ("uid", LongType()), ("gid", LongType()), ("mode", LongType()),
    ("is_dir", BooleanType()), ("is_symlink", BooleanType()), ("link_target", StringType()),
    ("scanned_at", TimestampType()),
)
UPLOAD_TASKS = _s(
    ("task_seq", LongType()), ("source_path", StringType()), ("dest_path", StringType()),
    ("status", StringType()), ("size_bytes", LongType()), ("created_at", TimestampType()),
    ("progress", DoubleType()),
)
RETRY_LEDGER = _s(
    ("run_id", StringType()), ("cloud_path", StringType()), ("process_count", LongType()),
    ("wait_hours", LongType()), ("written_at", TimestampType()),
)
TRACKER = StructType([
    StructField("url", StringType(), True), StructField("msg", StringType(), True),
    StructField("status", LongType(), True),
])
TORRENTS = _s(
    ("hash", StringType()), ("name", StringType()), ("category", StringType()),
    ("tags", StringType()), ("tracker", StringType()), ("magnet_uri", StringType()),
    ("size", LongType()), ("seeding_time", LongType()), ("progress", DoubleType()),
    ("state", StringType()), ("state_group", StringType()), ("added_on", TimestampType()),
    ("save_path", StringType()), ("trackers", ArrayType(TRACKER, True)),
)
TORRENT_CATEGORIES = _s(("category", StringType()), ("save_path", StringType()))
CATALOG_ITEMS = _s(
    ("item_id", StringType()), ("name", StringType()), ("production_year", IntegerType()),
    ("item_type", StringType()), ("provider_ids", MapType(StringType(), StringType(), True)),
    ("path", StringType()), ("item_seq", LongType()), ("date_created", TimestampType()),
)
MEDIA_LIBRARIES = _s(
    ("library_id", StringType()), ("name", StringType()), ("library_seq", LongType()),
    ("collection_type", StringType()),
    ("sub_folders", ArrayType(StructType([StructField("path", StringType(), True)]), True)),
    ("path_infos", ArrayType(StructType([
        StructField("path", StringType(), True),
        StructField("network_path", StringType(), True),
    ]), True)),
)
STORAGE_ACCOUNTS = _s(
    ("account_id", StringType()), ("root", StringType()), ("total_bytes", LongType()),
    ("used_bytes", LongType()), ("free_bytes", LongType()), ("quota_total", LongType()),
    ("quota_free", LongType()), ("reported_at", TimestampType()),
)
FS_EVENTS = _s(
    ("event_id", LongType()), ("ts", TimestampType()), ("event_type", StringType()),
    ("src_path", StringType()), ("dest_path", StringType()), ("is_directory", BooleanType()),
    ("received_at", TimestampType()),
)
TASK_EVENTS = _s(
    ("ts", TimestampType()), ("task_seq", LongType()), ("dest_path", StringType()),
    ("status", StringType()),
)
UPLOAD_OBSERVATIONS = _s(
    ("run_seq", LongType()), ("ts", TimestampType()), ("cloud_path", StringType()),
    ("status", StringType()), ("in_cloud", BooleanType()), ("base_wait_hours", LongType()),
    ("age_hours", LongType()),
)
LINK_RESULTS = _s(
    ("action_id", StringType()), ("run_id", StringType()), ("ts", TimestampType()),
    ("mode", StringType()), ("action", StringType()), ("outcome", StringType()),
    ("target", StringType()), ("reason", StringType()),
)
LIBRARY_SNAPSHOTS = _s(
    ("file_id", LongType()), ("taken_at", TimestampType()), ("path", StringType()),
    ("size_bytes", LongType()),
)
POLICY_RULES = _s(
    ("rule_id", LongType()), ("kind", StringType()), ("priority", LongType()), ("keyword", StringType()),
    ("up_to_bytes", LongType()), ("amount", LongType()),
)
OBSERVED_TASKS = _s(("run_seq", LongType()), ("cloud_path", StringType()), ("task_seq", LongType()))

TABLES: dict[str, StructType] = {
    "file_listing": FILE_LISTING,
    "upload_tasks": UPLOAD_TASKS,
    "retry_ledger": RETRY_LEDGER,
    "torrents": TORRENTS,
    "torrent_categories": TORRENT_CATEGORIES,
    "catalog_items": CATALOG_ITEMS,
    "media_libraries": MEDIA_LIBRARIES,
    "storage_accounts": STORAGE_ACCOUNTS,
    "fs_events": FS_EVENTS,
    "task_events": TASK_EVENTS,
    "upload_observations": UPLOAD_OBSERVATIONS,
    "link_results": LINK_RESULTS,
    "library_snapshots": LIBRARY_SNAPSHOTS,
    "policy_rules": POLICY_RULES,
    "observed_tasks": OBSERVED_TASKS,
}
