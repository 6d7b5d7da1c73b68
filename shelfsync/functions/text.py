"""Text rules: readable sizes, durations, script tests and label normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfsync.functions.paths import idiv

SIZE_UNITS = ["B", "KB", "MB", "GB", "TB", "PB", "EB"]
# CJK Unified Ideographs, U+4E00 to U+9FFF: the script a well-named title must carry.
CJK = r"[\x{4E00}-\x{9FFF}]"
ASCII_LETTER = r"[A-Za-z]"


def readable_size(n: Column) -> Column:
    """'0 B' for n <= 0, else n / 1024^k with two decimals and a unit.

    k is the largest power (at most 6) with n > 1024^k, so an exact power keeps
    the lower unit: 1024 is '1024.00 B'. It comes from the bit length of n - 1:
    n > 2^(10k) exactly when n - 1 has more than 10k bits. Rounding is
    half-to-even on the exact quotient, done in decimal arithmetic so no float
    error creeps in.
    """
    bits = F.length(F.bin(n - F.lit(1)))
    k = F.least(F.lit(6), idiv(bits - F.lit(1), 10)).cast("int")
    dec = "decimal(38,0)"
    d = F.call_function("shiftleft", F.lit(1).cast("long"), k * 10).cast(dec)
    m = n.cast(dec) * F.lit(100).cast(dec)
    # floor(m / d) and the remainder, then half-to-even on the remainder.
    cents = F.call_function("div", m, d)
    r2 = F.call_function("mod", m, d) * F.lit(2).cast(dec)
    up = F.when(r2 > d, 1).when((r2 == d) & (F.pmod(cents, F.lit(2)) == 1), 1).otherwise(0)
    rounded = cents + up
    text = F.format_string("%d.%02d %s", idiv(rounded, 100), F.pmod(rounded, F.lit(100)),
                           F.element_at(F.array(*[F.lit(u) for u in SIZE_UNITS]), k + 1))
    return F.when(n.isNull(), F.lit(None).cast("string")).when(n <= 0, F.lit("0 B")).otherwise(text)


def duration_text(seconds: Column) -> Column:
    """Non-zero parts of 'N小时 N分钟 N秒' joined by a space, or '0秒'; no days."""
    h = idiv(seconds, 3600)
    m = idiv(F.pmod(seconds, F.lit(3600)), 60)
    s = F.pmod(seconds, F.lit(60))
    parts = F.concat_ws(
        " ",
        F.when(h > 0, F.concat(h.cast("string"), F.lit("小时"))),
        F.when(m > 0, F.concat(m.cast("string"), F.lit("分钟"))),
        F.when(s > 0, F.concat(s.cast("string"), F.lit("秒"))),
    )
    return F.when(parts == "", F.lit("0秒")).otherwise(parts)


def normalise_label(label: Column) -> Column:
    """Remove every ASCII space and lower-case, as categories are stored."""
    return F.lower(F.regexp_replace(label, " ", ""))


def has_cjk(text: Column) -> Column:
    return text.rlike(CJK)
