"""Building blocks of the reports, each a function of DataFrames.

* ``stages``: which stages close tasks, stage-project links, stage rank.
* ``tasks``: counted, open, closed, late, finished and stale tasks.
* ``counters``: the four status counters, separately and in one pass.
* ``numbering``: dense row ids in a stated order, saved or lazy.
* ``feed``: the change feed: de-duplication, merging, deletions, stays.
* ``quality``: reference checks and quarantine of dangling tasks.
* ``joins``: size-checked broadcasts.
"""
