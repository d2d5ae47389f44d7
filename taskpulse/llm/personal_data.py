"""Personal data in documents: fixed patterns, and secrets found by labelers that check each other.

E-mail addresses, IP addresses, card and phone numbers have exact patterns.
Passwords, keys and tokens don't. For those, several weak labelers vote on
each string that looks random. Expectation-maximisation finds how reliable each
labeler is from how they agree over the whole corpus, and a logistic classifier
learns the final verdict from the votes and the shape of the string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.rows import keyed_documents, saved
from taskpulse.llm.words import text_chunks

KINDS = ("email", "ip", "card", "phone", "secret")

# A run is only entered at its start, so long runs take no longer than short ones.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_NO_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{12,}+")

#: Words that announce a secret.
GAZETTEER = ("password", "passwd", "pwd", "passphrase", "token", "secret", "key", "apikey", "credential", "auth")
_ANNOUNCED = re.compile(rf"(?:{'|'.join(GAZETTEER)})\W{{1,5}}$", re.IGNORECASE)
_ASSIGNED = re.compile(r"[=:]\s?[\"']?$")
#: What a gazetteer word and an assignment sign introduce, whatever its length.
_STATED = re.compile(
    rf"(?:{'|'.join(GAZETTEER)})[\"']?\s?[=:]\s?[\"']?([^\s\"',;]*[^\s\"',;.!?)])", re.IGNORECASE
)
_KEY_SHAPE = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|(?=.*[a-f])(?=.*[0-9])[0-9a-f]{16,}")
LABELERS = 5


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    values = [int(d) for d in reversed(digits)]
    return sum(v if k % 2 == 0 else 2 * v - 9 * (v > 4) for k, v in enumerate(values)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the four exact kinds, sorted; kinds are places in ``KINDS``."""
    spans, last = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        at = start = match.start()
        while start > last and not _NO_LOCAL.match(text[start - 1]):
            start -= 1
        if start < at:
            spans.append((start, 0, match.end()))
            last = match.end()
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match.groups()]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = re.sub(r"[ -]", "", match[0]) if match.end() - match.start() <= 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int]]:
    """Places of the strings that labelers vote on: what is stated as a secret, and what looks random."""
    stated = [match.span(1) for match in _STATED.finditer(text)]
    found, at = [], 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(stated) and stated[at][1] <= start:
            at += 1
        if at == len(stated) or stated[at][0] >= end:
            found.append((start, end))
    return sorted(stated + found)


def votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """Each labeler's vote on a string: 0 no, 1 abstains, 2 yes."""
    own, ahead = text[start:end], text[max(0, start - 20) : start]
    digits = [c.isdigit() for c in own]
    changes = sum(a != b for a, b in zip(digits, digits[1:]))
    return (
        2 if _KEY_SHAPE.fullmatch(own) else 1,
        2 if _ANNOUNCED.search(ahead) else 1,
        2 if _ASSIGNED.search(ahead) else 1,
        2 if changes >= 4 else 0 if changes < 2 else 1,
        2 if len(own) >= 16 and "-" not in own and "/" not in own else 0 if own.count("-") + own.count("/") > 1 else 1,
    )


def _code(text: str, start: int, end: int) -> int:
    """Votes and shape of a string as one number below 3**5 * 12."""
    own, code = text[start:end], 0
    for vote in votes(text, start, end):
        code = 3 * code + vote
    length = min((end - start) // 8 - 1, 3)
    letters = 0 if own.lower() == own else 1 if own.upper() == own else 2
    return (code * 4 + max(length, 0)) * 3 + letters


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        column = batch.column("text")
        for texts in text_chunks(column):
            # Digits, @, and the signs that assign something.
            marks = np.concatenate([[0], np.cumsum((texts.data >= 48) & (texts.data <= 58) | (texts.data == 61) | (texts.data == 64))])
            marked = np.diff(marks[texts.offsets]) > 0
            exact, maybe = [], []
            for k, any_mark in enumerate(marked.tolist()):
                text = column[texts.first + k].as_py() if any_mark else ""
                spans = pattern_spans(text) if any_mark else []
                exact.append([{"start": s, "kind": kind, "end": e} for s, kind, e in spans])
                found, at = [], 0
                for start, end in candidates(text) if any_mark else ():
                    while at < len(spans) and max(e for _, _, e in spans[at : at + 1]) <= start:
                        at += 1
                    if not any(s < end and e > start for s, _, e in spans[at : at + 4]) and not text[start:end].isdigit():
                        found.append({"start": start, "kind": _code(text, start, end), "end": end})
                maybe.append(found)
            rows = batch.column("row").slice(texts.first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(exact, pa.list_(place)), pa.array(maybe, pa.list_(place))], ["row", "exact", "maybe"]
            )


def reliabilities(ballots: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each ballot's strings are secrets, and each labeler's chances of its votes.

    ``ballots`` has a row per different ballot and a column per labeler, with
    votes 0 to 2. The second array is indexed by truth, labeler and vote.
    Starts from the share of yes votes among those cast.
    """
    yes, no = (ballots == 2).sum(1), (ballots == 0).sum(1)
    chance = np.clip((yes + 0.1) / (yes + 3 * no + 0.6), 0.05, 0.95)
    for _ in range(rounds):
        weights = np.stack([(1 - chance) * counts, chance * counts])
        seen = np.stack([(weights[:, :, None] * (ballots == v)).sum(1) for v in range(3)], axis=2) + 0.5
        votes_by_truth = seen / seen.sum(2, keepdims=True)
        prior = np.clip(weights.sum(1) / max(counts.sum(), 1), 1e-6, 1)
        logs = np.log(prior)[:, None] + np.log(votes_by_truth[:, np.arange(ballots.shape[1]), ballots]).sum(2)
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return chance, votes_by_truth


def secret_codes(codes: np.ndarray, counts: np.ndarray) -> list[int]:
    """The codes that the span classifier takes for secrets."""
    if not len(codes):
        return []
    shape, ballot = codes % 12, codes // 12
    ballots = np.stack([ballot // 3 ** (LABELERS - 1 - k) % 3 for k in range(LABELERS)], axis=1)
    chance, _ = reliabilities(ballots, counts)
    parts = [ballots[:, k : k + 1] == np.arange(3) for k in range(LABELERS)]
    x = np.concatenate([*parts, (shape // 3)[:, None] == np.arange(4), (shape % 3)[:, None] == np.arange(3)], axis=1)
    x, share, weights = np.column_stack([x, np.ones(len(x))]).astype(float), counts / counts.sum(), np.zeros(x.shape[1] + 1)
    for _ in range(3_000):
        error = 1 / (1 + np.exp(-x @ weights)) - chance
        weights -= 0.5 * (x.T @ (share * error) + 1e-4 * weights)
    return [int(c) for c, s in zip(codes, x @ weights) if s > 0]


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind


def _listed(spans: str, kinds: int = len(KINDS)) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS[:kinds]])

    def text(span: Column) -> Column:
        return F.concat_ws(":", F.element_at(names, span["kind"] + 1), span["start"], span["end"])

    return F.array_join(F.transform(F.sort_array(spans), text), ",")


def personal_data(documents: DataFrame) -> DataFrame:
    """Places of personal data in every document.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``exact`` (spans of these four kinds as ``kind:start:end``, in code points,
    by start, then kind, joined by commas) and ``spans`` (the same with those of
    kind ``secret``). A null text counts as empty. Repeated rows each get a row.
    """
    docs = keyed_documents(documents)
    place = "array<struct<start: int, kind: int, end: int>>"
    found = saved(docs.select("row", "text").mapInArrow(_scan, f"row long, exact {place}, maybe {place}"))
    # At most 3**5 * 12 different codes.
    ballots = found.select(F.explode("maybe").alias("span")).groupBy("span.kind").count().orderBy("kind").toPandas()
    secrets = secret_codes(ballots["kind"].to_numpy(np.int64), ballots["count"].to_numpy(np.float64))
    taken = F.array(*[F.lit(c) for c in secrets]).cast("array<int>")
    added = F.transform(
        F.filter("maybe", lambda s: F.array_contains(taken, s["kind"])),
        lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), s["end"].alias("end")),
    )
    counts = [
        F.size(F.filter("exact", _of_kind(k))).cast("bigint").alias(f"n_{kind}")
        for k, kind in enumerate(KINDS[:4])
    ]
    out = found.withColumn("every", F.concat("exact", added)).select(
        "row", *counts, _listed("exact", 4).alias("exact"), _listed("every").alias("spans")
    )
    return docs.select("row", "doc_id").join(out, "row").drop("row")
