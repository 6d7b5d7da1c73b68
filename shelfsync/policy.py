"""The rules that drive every job, gathered in one frozen object.

Users tune the engine by passing a different ``Policy``; operators never read
globals. All lists keep their priority order where order matters.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

GIB = 1 << 30
TIB = 1 << 40

# Default as-of time of a snapshot: 2024-04-01 00:00 UTC.
DEFAULT_AS_OF = datetime(2024, 4, 1, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Roots:
    """Root folder of each store, and the gateway's view of staging."""

    downloads: str = "/mnt/pool/dl/qb"
    staging: str = "/mnt/pool/dl/hlink"
    cloud: str = "/netdisk(acct01)/media"
    gateway: str = "/local/dl/hlink"
    mount: str = "/mnt/pool/netdisk/media"
    symlink: str = "/mnt/pool/link/slink"
    strm: str = "/mnt/pool/link/strm"

    def of_store(self, store: str) -> str:
        return getattr(self, store)


@dataclass(frozen=True)
class Policy:
    roots: Roots = field(default_factory=Roots)
    # Path level (1-based, over non-empty segments) of the title folder in staging
    # and of the torrent folder in downloads.
    staging_title_level: int = 7
    downloads_title_level: int = 6
    # Extensions of media files, which get a symlink or a .strm pointer.
    media_ext: tuple[str, ...] = (
        "mp4", "mkv", "m2ts", "iso", "wmv", "3gp", "ts", "flv",
        "rm", "rmvb", "avi", "mov", "vob", "m4v", "f4v", "webm",
        "mpg", "mpeg", "asf", "asx", "dat", "flac", "ape", "wav",
    )
    # Extensions of sidecar files (metadata, artwork, subtitles), which are copied.
    sidecar_ext: tuple[str, ...] = (
        "nfo", "jpg", "jpeg", "png", "gif", "webp", "txt", "md5",
        "xml", "srt", "ass", "sup", "mp3", "aac", "doc", "docx",
        "pdf", "ssa", "sub", "vtt", "smi", "lrc",
    )
    # Extension of the download client's unfinished files, compared lower-cased.
    incomplete_ext: str = "!qb"
    # Release-group upload waits in hours, in priority order: the first group that
    # occurs in a file name decides.
    group_waits: tuple[tuple[str, int], ...] = (
        ("CMCT", 8), ("ADE", 5), ("FRDS", 5), ("CHD", 24), ("WiKi", 10),
        ("beAst", 12), ("PTer", 15), ("OurTV", 6), ("HHWEB", 8),
    )
    # Size bands: (upper bound in GiB, inclusive; wait hours). The last band is open.
    size_bands: tuple[tuple[float, int], ...] = (
        (1, 1), (5, 3), (10, 6), (20, 10), (30, 15),
        (50, 22), (70, 30), (300, 42), (900, 66),
    )
    open_band_wait: int = 100
    # First-upload back-off: hours added per retry, and the give-up limits.
    retry_increment_hours: int = 4
    retry_max_count: int = 5
    retry_max_wait_hours: int = 100
    # A file larger than this many bytes counts as "large" (a movie, or an upload
    # worth controlling).
    large_file_bytes: int = 10_485_760
    # Minimum seeding days per tracker keyword, checked before deleting a torrent.
    seed_holds: tuple[tuple[str, int], ...] = (("chdbits", 6), ("btschool", 5))
    # Tracker-message keywords that mark a torrent as dead (case-sensitive).
    dead_keywords: tuple[str, ...] = (
        "exist", "anned", "register", "Dupe", "Nuked", "frozen",
        "音轨", "压制", "重新", "出错", "标错", "错误", "打包",
    )
    # Link modes: full sync and per-run incremental linking; refresh tree.
    full_link_mode: str = "both"
    part_link_mode: str = "both"
    refresh_tree: str = "strm"
    # Switches of the torrent clean-up and the run report.
    delete_finished: bool = True
    delete_dead: bool = True
    hide_zero_counters: bool = False
    # Owner and permission bits wanted for written links and copies (0755).
    owner_uid: int = 1000
    owner_gid: int = 100
    file_mode: int = 0o755
    # Upload-task match rule: "exact" on the cloud path, or "contains".
    task_match: str = "exact"
    # Match catalog movies by TMDB id when both sides have one.
    use_tmdb: bool = False
    # Live watch: how long after a file event its upload task may still appear.
    task_wait_seconds: int = 13
    # Progress report interval of a full sync.
    progress_window: str = "1 hour"

    def with_(self, **changes) -> "Policy":
        return replace(self, **changes)

    def active_link_modes(self, mode: str) -> list[str]:
        """The link trees served by a mode: strm, slink or both."""
        if mode not in ("strm", "slink", "both"):
            raise ValueError(f"link mode must be strm, slink or both, not {mode!r}")
        return ["slink", "strm"] if mode == "both" else [mode]


DEFAULT_POLICY = Policy()

# Lifecycle state codes with their label prefix and roll-up token. The label
# strings are the library's vocabulary for torrent categories.
STATE_PREFIX = {
    "metadata": "元数据",
    "rescrape": "请重新刮削",
    "uploaded": "已上传可删",
    "not_uploaded": "文件未上传",
    "paused": "上传暂停中",
    "waiting": "上传等待中",
    "preprocessing": "上传处理中",
    "transferring": "上传进行中",
    "queued": "上传排队中",
    "finishing": "上传结束中",
    "error": "上传失败了",
    "fatal": "上传出错了",
}
STATE_TOKEN = {
    "rescrape": "刮削",
    "uploaded": "有删",
    "not_uploaded": "未上传",
    "paused": "暂停",
    "waiting": "等待",
    "preprocessing": "处理",
    "transferring": "进行",
    "queued": "排队",
}
# Upload-task status of the cloud gateway -> lifecycle state.
STATUS_STATE = {
    "Pause": "paused",
    "WaitingforPreprocessing": "waiting",
    "Preprocessing": "preprocessing",
    "Transfer": "transferring",
    "Inqueue": "queued",
    "Finish": "finishing",
    "Error": "error",
    "FatalError": "fatal",
}
ACTIVE_STATUSES = ("Transfer", "Inqueue")
FAILED_STATUSES = ("Error", "FatalError")
STORES = ("downloads", "staging", "cloud", "symlink", "strm")
