"""Path rules: segments, levels, names, extensions and root swaps.

Levels are 1-based and count the non-empty segments of a path split on '/'.
Roots are replaced only as leading whole segments, never where their text
happens to occur later in a path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_LEN = 2_147_483_647


def idiv(a: Column, b) -> Column:
    """Integral division, as SQL's ``div``; exact on BIGINT and DECIMAL."""
    return F.call_function("div", a, b if isinstance(b, Column) else F.lit(b))


def segments(path: Column) -> Column:
    return F.array_remove(F.split(path, "/"), "")


def level(segs: Column, n: int) -> Column:
    """Segment ``n`` (1-based) or NULL when the path is shallower."""
    return F.try_element_at(segs, F.lit(n))


def prefix_path(segs: Column, n: int) -> Column:
    """'/' followed by the first ``n`` segments, or NULL when shallower."""
    return F.when(F.size(segs) >= n, F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, n), "/")))


def last_segment(path: Column) -> Column:
    return F.try_element_at(segments(path), F.lit(-1))


def _after_last(text: Column, mark: str) -> Column:
    return F.substring_index(text, mark, -1)


def _cut_end(text: Column, tail: Column) -> Column:
    """The text without its ending ``tail`` and the character before that."""
    return F.substring(text, F.lit(1), F.length(text) - F.length(tail) - 1)


def parent_of(path: Column) -> Column:
    """The path without its last '/' and what follows; '' without a '/'."""
    return _cut_end(path, _after_last(path, "/"))


def _has_ext(name: Column) -> Column:
    return F.locate(".", name, 2) > 0


def ext_of(name: Column) -> Column:
    """Lower-cased text after the last '.'; NULL without a '.' or when the only '.' leads."""
    return F.when(_has_ext(name), F.lower(_after_last(name, ".")))


def strip_ext(path: Column) -> Column:
    """The path without its last '.' and extension (the stem), as is when the name has none."""
    named = path.contains("/") & _has_ext(_after_last(path, "/"))
    return F.when(named, _cut_end(path, _after_last(path, "."))).otherwise(path)


def replace_ext(path: Column, new_ext: str) -> Column:
    return F.concat(strip_ext(path), F.lit("." + new_ext))


def is_under(path: Column, root: str) -> Column:
    return (path == F.lit(root)) | path.startswith(root.rstrip("/") + "/")


def rel_of(path: Column, root: str) -> Column:
    """Text after the leading whole segments ``root`` ('' for the root itself), else NULL."""
    root = root.rstrip("/")
    return (
        F.when(path == F.lit(root), F.lit(""))
        .when(path.startswith(root + "/"), F.substring(path, len(root) + 1, _MAX_LEN))
    )


def swap_root(path: Column, old: str, new: str) -> Column:
    """Replace the leading whole segments ``old`` by ``new``; NULL if not under ``old``."""
    return F.concat(F.lit(new.rstrip("/")), rel_of(path, old))


def ancestors(segs: Column, from_level: int) -> Column:
    """Folder paths at levels ``from_level`` .. size(segs), as an array."""
    return F.transform(
        F.sequence(F.lit(from_level), F.size(segs)),
        lambda i: F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, i), "/")),
    )


def root_level(root: str) -> int:
    return len([s for s in root.split("/") if s])
