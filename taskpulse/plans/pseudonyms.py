"""Copies of the task tables without personal data, for test systems and outside analysts."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.sources.tables import DECLARED_COLUMNS, TaskTables, table_path

#: Columns with personal data and the kind of each; equal values of a kind get equal replacements.
PERSONAL_COLUMNS = {
    "project_task": {"user_id": "user id", "name": "title"},
    "project_task_log": {"user_id": "user id", "name": "title"},
    "res_users": {"id": "user id", "partner_id": "person id", "login": "login"},
    "res_partner": {"id": "person id", "name": "person name"},
}
_LOW, _HIGH = (1 << 32) - 1, (1 << 31) - 1


def keyed_digest(secret: str, message: Column) -> Column:
    """HMAC-SHA-256 of a text column in hexadecimal, from built-in functions."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(message, "UTF-8")), 256))), 256)


def replaced_text(secret: str, kind: str, text: Column) -> Column:
    """A digest in place of a text; NULL stays NULL."""
    return keyed_digest(secret, F.concat(F.lit(f"{kind}:"), text))


def replaced_id(secret: str, kind: str, number: Column) -> Column:
    """Another id in place of an id, a different one for each; NULL and the sign stay.

    The lower half of the id's bits changes the upper one, and the other way
    round, twice each. Every step can be undone with the secret, so no two ids
    meet (a Feistel network).
    """

    def drawn(step: int, half: Column) -> Column:
        digest = keyed_digest(secret, F.concat(F.lit(f"{kind}:{step}:"), half.cast("string")))
        return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")

    high = F.shiftright(number, 32).bitwiseAND(F.lit(_HIGH))
    low = number.bitwiseAND(F.lit(_LOW))
    for step in (0, 2):
        high = high.bitwiseXOR(drawn(step, low).bitwiseAND(F.lit(_HIGH)))
        low = low.bitwiseXOR(drawn(step + 1, high))
    sign = number.bitwiseAND(F.lit(-(1 << 63)))
    return sign.bitwiseOR(F.shiftleft(high, 32)).bitwiseOR(low)


def pseudonymised(table: str, rows: DataFrame, secret: str) -> DataFrame:
    """``rows`` of one of the task tables with its personal columns replaced."""
    kinds = PERSONAL_COLUMNS.get(table, {})

    def column(name: str) -> Column:
        if name not in kinds:
            return F.col(name)
        replaced = replaced_text if DECLARED_COLUMNS[table][name] == "string" else replaced_id
        return replaced(secret, kinds[name], F.col(name)).alias(name)

    return rows.select([column(name) for name in rows.columns])


def write_pseudonymised_tables(tables: TaskTables, output: str, secret: str) -> None:
    """Write copies of all nine tables to ``output``, a new folder.

    User and person ids, logins, person names and task titles are replaced by
    keyed values, alike in every table, so joins and counters stay as they are.
    Without ``secret`` nobody can compute or check a replacement. Query plans
    show values derived from it, so event logs need the same care.
    """
    if not secret:
        raise ValueError("the secret is empty")
    for table in DECLARED_COLUMNS:
        pseudonymised(table, tables.table(table), secret).write.mode("errorifexists").parquet(table_path(output, table))
