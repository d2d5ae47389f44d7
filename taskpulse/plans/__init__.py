"""The reports and what is built on them.

* ``reports``: status overview, status lines, drill-down, export.
* ``search``: list filters and displayed columns.
* ``totals``: roll-ups, triage, approximate figures, history over dates.
* ``history``: reports over the task table rebuilt from the change feed.
* ``export``: paged JSON documents and JSON Lines files.
* ``views``: session views for SQL users.
* ``snapshot``: the daily, date-partitioned report tables.
"""
