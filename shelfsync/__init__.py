"""shelfsync: reconcile media-library file inventories and plan their lifecycle on Spark.

Snapshot tables (storage listings, upload queue, retry ledger, torrent client, media
server) and event streams go in; state, action-plan and report tables come out.
Nothing here touches the files it describes: every side effect is a plan row.
"""

from shelfsync.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
