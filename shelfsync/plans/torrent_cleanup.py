"""The daily torrent clean-up: retention, dead downloads, unrecognised torrents, unused categories."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsync.operators import reports as rp
from shelfsync.operators import torrents as tr
from shelfsync.policy import DEFAULT_POLICY, Policy


@dataclass
class TorrentCleanup:
    torrents: DataFrame
    categories: DataFrame
    policy: Policy = DEFAULT_POLICY

    @property
    def retention(self) -> DataFrame | None:
        return tr.plan_retention(self.torrents, self.policy) if self.policy.delete_finished else None

    @property
    def dead(self) -> DataFrame | None:
        return tr.plan_dead_torrents(self.torrents, self.policy) if self.policy.delete_dead else None

    @property
    def unrecognized(self) -> DataFrame:
        return tr.unrecognized_torrents(self.torrents)

    def removed_hashes(self) -> DataFrame:
        """Hashes that the enabled steps delete, taken out before categories are judged."""
        parts = []
        if self.retention is not None:
            parts.append(self.retention.filter(F.col("decision") == "delete").select("hash"))
        if self.dead is not None:
            parts.append(self.dead.select("hash"))
        if not parts:
            return self.torrents.select("hash").filter(F.lit(False))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @property
    def unused(self) -> DataFrame:
        return tr.unused_categories(self.categories, self.torrents, self.removed_hashes())

    def plan(self) -> DataFrame:
        """(item, kind, decision) rows in step order: retention, dead, unrecognised, categories."""
        parts = []
        if self.retention is not None:
            parts.append(self.retention.select(F.col("hash").alias("item"), F.lit("torrent").alias("kind"),
                                               "decision"))
        if self.dead is not None:
            parts.append(self.dead.select(F.col("hash").alias("item"), F.lit("torrent").alias("kind"),
                                          F.lit("dead").alias("decision")))
        parts.append(self.unrecognized.select(F.col("hash").alias("item"), F.lit("torrent").alias("kind"),
                                              F.lit("unrecognized").alias("decision")))
        parts.append(self.unused.select(F.col("category").alias("item"), F.lit("category").alias("kind"),
                                        F.lit("remove_category").alias("decision")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def report(self) -> DataFrame:
        """Counters deleted, suspect, dead, unrecognized, categories_removed; NULL when disabled."""
        plan = self.plan()
        d = F.col("decision")
        null = F.lit(None).cast("long")
        fin, dead = self.policy.delete_finished, self.policy.delete_dead
        return rp.counters([
            ("deleted", F.count_if(d == "delete") if fin else null),
            ("suspect", F.count_if(d == "suspect") if fin else null),
            ("dead", F.count_if(d == "dead") if dead else null),
            ("unrecognized", F.count_if(d == "unrecognized")),
            ("categories_removed", F.count_if(d == "remove_category")),
        ], plan)

    def action_rows(self) -> DataFrame:
        """Plan rows for the action-plan table: torrent deletions and category removals."""
        plan = self.plan().filter(F.col("decision").isin("delete", "dead", "remove_category"))
        return plan.select(
            F.when(F.col("kind") == "category", "remove_category").otherwise("delete_torrent").alias("action"),
            F.lit("torrents").alias("store"), F.col("item").alias("target"),
            F.lit(None).cast("string").alias("source")).distinct()
