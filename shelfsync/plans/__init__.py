"""Jobs: the reconcile run, full link sync, torrent clean-up, reports and the action plan."""
