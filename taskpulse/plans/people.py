"""Status counters per person, where one person may have several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.operators.counters import COUNTERS
from taskpulse.operators.numbering import require_checkpoint_dir
from taskpulse.plans.reports import STATUS_COUNTERS_CTE


def linked_accounts(users: DataFrame) -> DataFrame:
    """``id`` and ``person_id``, the smallest account id reachable from it by shared details.

    Accounts share a detail if their partner is equal, or their login after
    lower-casing and dropping outer spaces. Each round gives every account the
    smallest label among those it shares a detail with, then that label's own
    label, which halves long chains. Only accounts with a shared detail take
    part, and each round's labels are saved, so a lost executor repeats one round.
    """
    require_checkpoint_dir(users.sparkSession)
    login = F.trim(F.lower("login"))
    details = F.array(
        F.struct(F.lit("partner").alias("kind"), F.col("partner_id").cast("string").alias("value")),
        F.struct(F.lit("login").alias("kind"), F.nullif(login, F.lit("")).alias("value")),
    )
    all_links = users.select("id", F.inline(details)).where(F.col("value").isNotNull())
    shared = all_links.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    links = all_links.join(shared, ["kind", "value"]).checkpoint()
    labels = links.select("id", F.col("id").alias("label")).distinct()
    moving = True
    while moving:
        lowest = links.join(labels, "id").groupBy("kind", "value").agg(F.min("label").alias("low"))
        reached = links.join(lowest, ["kind", "value"]).groupBy("id").agg(F.min("low").alias("low"))
        ends = labels.select(F.col("id").alias("low"), F.col("label").alias("end"))
        stepped = reached.join(ends, "low").join(labels, "id")
        labels = stepped.select("id", F.least("low", "end").alias("label"), F.col("label").alias("before")).checkpoint()
        moving = not labels.where("label <> before").isEmpty()
        labels = labels.drop("before")
    people = users.select("id").join(labels, "id", "left")
    return people.select("id", F.coalesce("label", "id").alias("person_id"))


def person_totals(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Status lines summed per person, with all ids of the person's accounts.

    An owner without an account is a person of that one id; lines without
    owner form one row with no ids.
    """
    people = linked_accounts(users)
    owners = lines.groupBy("user_id").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    person = people.withColumnRenamed("id", "user_id")
    totals = (
        owners.join(person, "user_id", "left")
        .groupBy(F.coalesce("person_id", "user_id").alias("person_id"))
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])
    )
    accounts = people.groupBy("person_id").agg(F.sort_array(F.collect_list("id")).alias("accounts"))
    own = F.filter(F.array("person_id"), lambda i: i.isNotNull())
    return totals.join(accounts, "person_id", "left").select(
        "person_id", F.coalesce("accounts", own).alias("user_ids"), *COUNTERS
    )


# --- SQL statement of the same result, for tests -----------------------------

PERSON_TOTALS_SQL = (
    "WITH RECURSIVE "
    + STATUS_COUNTERS_CTE
    + """,
reached AS (
    SELECT id AS start, id FROM res_users
    UNION
    SELECT r.start, b.id
    FROM reached r
    JOIN res_users a ON a.id = r.id
    JOIN res_users b ON a.partner_id = b.partner_id
                     OR (trim(lower(a.login)) = trim(lower(b.login)) AND trim(a.login) <> '')
),
people AS (SELECT start AS id, min(id) AS person_id, list_sort(list(id)) AS user_ids FROM reached GROUP BY start)
SELECT coalesce(p.person_id, l.user_id) AS person_id,
       coalesce(any_value(p.user_ids), CASE WHEN any_value(l.user_id) IS NULL THEN [] ELSE [any_value(l.user_id)] END)
           AS user_ids,
       CAST(sum(nbr_open) AS BIGINT) AS nbr_open, CAST(sum(nbr_open_delay) AS BIGINT) AS nbr_open_delay,
       CAST(sum(nbr_done_month) AS BIGINT) AS nbr_done_month, CAST(sum(nbr_done_lastwk) AS BIGINT) AS nbr_done_lastwk
FROM lines l LEFT JOIN people p ON p.id = l.user_id
GROUP BY coalesce(p.person_id, l.user_id)"""
)
