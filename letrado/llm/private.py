"""Personal data in texts: fixed patterns, and further spans found by weak supervision.

The patterns give e-mail and IP addresses, card and phone numbers.  Other spans that might
be private (numbers without a country code, written-out addresses, secrets) are candidates
on which simple labelers vote: shapes, word lists and the words before the span.  No one
labels them by hand; expectation-maximisation over the votes of all documents estimates how
reliable each labeler is, and a classifier trained on the result decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm.tables import documents, map_texts, stored

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")


def _luhn(digits: str) -> bool:
    doubled = [2 * int(d) - 9 * (d > "4") for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping addresses, in time linear in the text: each begins as early before its @ as it can."""
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            out.append((start, end := host.end()))
        # What lies before this @ cannot be part of a later address.
        end = max(end, at + 1)
        at = text.find("@", end)
    return out


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every e-mail, IP, card and phone, ordered; kinds count as listed in ``KINDS``."""
    out = [(a, 0, b) for a, b in _emails(text)]
    if DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if 12 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and _luhn(digits):
                out.append((m.start(), 2, m.end()))
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(out)


# Further candidates, by the kind they would be.
CANDIDATES = (
    # Digits inside a longer word belong to that word, which may be a secret.
    ("card", re.compile(r"(?<![A-Za-z0-9_])[0-9]{13,19}(?![A-Za-z0-9_])")),
    ("phone", re.compile(r"(?:\+?[0-9]{1,3}[ .-]?)?\(?[0-9]{2,5}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")),
    ("secret", re.compile(r"[A-Za-z0-9_/+=-]*[0-9][A-Za-z0-9_/+=-]*")),
)
WRITTEN_AT = re.compile(r"[\[(] ?(?:at|AT) ?[\])]")
WRITTEN_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[(] ?(?:at|AT) ?[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(] ?(?:dot|DOT) ?[\])]) ?[A-Za-z0-9-]{1,63}){1,5}")

# Words that announce private data, and words that announce other numbers.
PRIVATE_WORDS = {
    "email", "mail", "contact", "phone", "tel", "telephone", "mobile", "cell", "call", "fax", "whatsapp", "password", "passwd", "pwd",
    "token", "secret", "key", "apikey", "api_key", "credential", "ssn", "passport", "account", "iban", "login", "user",
}
OTHER_WORDS = {
    "page", "pages", "chapter", "section", "figure", "fig", "table", "version", "isbn", "issn", "year", "vol", "volume", "no",
    "number", "line", "step", "part", "article", "in", "since", "until", "from",
}
KEY_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_live", "xoxb", "xoxp", "AIza", "eyJ")

LABELERS = 7


def votes(kind: str, span: str, before: str) -> tuple[int, ...]:
    """One vote per labeler: 1 private, 0 not private, -1 no opinion."""
    digits = sum(c in "0123456789" for c in span)
    words = re.findall(r"[a-z_]+", before.lower())
    last = words[-1] if words else ""
    mixed = digits > 2 and len(span) - digits > 2 and kind == "secret"
    return (
        1 if (kind == "card" and _luhn(span)) or (kind == "phone" and 7 <= digits <= 15) or (kind == "secret" and len(span) >= 16 and mixed) or kind == "email" else 0,
        1 if last in PRIVATE_WORDS else 0 if last in OTHER_WORDS else -1,
        1 if before.rstrip("\"' ")[-1:] in ("=", ":") and last in PRIVATE_WORDS else -1,
        1 if span.startswith(KEY_STARTS) else -1,
        1 if len(set(span)) >= 10 and mixed else 0 if len(set(span)) < 5 else -1,
        0 if len(span) <= 6 else -1,
        0 if re.fullmatch(r"(?:1[5-9]|20)[0-9]{2}(?:[ /.-][0-9]{1,4})*", span) else -1,
    )


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, str, tuple[int, ...]]]:
    """(start, end, kind, votes) of spans that may be private and do not touch a fixed one or each other."""
    starts, ends, out = [-1], [-1], []
    for a, _, b in taken:
        if a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    found = chain(
        ((m, "email") for m in (WRITTEN_EMAIL.finditer(text) if WRITTEN_AT.search(text) else ())),
        ((m, kind) for kind, pattern in CANDIDATES for m in _near_digits(pattern, text)),
    )
    for m, kind in found:
        a, b = m.span()
        i = bisect_left(starts, b)
        if b - a >= 5 and ends[i - 1] <= a:
            starts.insert(i, a)
            ends.insert(i, b)
            out.append((a, b, kind, votes(kind, m[0], text[max(0, a - 24) : a])))
    return out


def _near_digits(pattern: re.Pattern, text: str):
    """Matches inside the words that hold digits; the rest of the text is skipped."""
    at, size = 0, len(text)
    while (digit := DIGIT.search(text, at)) is not None:
        start = digit.start()
        while start > at and text[start - 1] in SPAN_CHARACTERS:
            start -= 1
        m = pattern.match(text, start) or pattern.match(text, digit.start())
        if m:
            yield m
        at = max(m.end() if m else 0, digit.end())
        while at < size and text[at] in "0123456789":
            at += 1


SPAN_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_/+=-(")


def spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``fixed`` and ``candidates``; other columns pass through.  Null reads as empty.

    Offsets count code points and end after the last one.
    """
    fixed = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    other = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("votes", pa.string())]))

    def make():
        def work(texts: list[str]) -> list[pa.Array]:
            sure, maybe = [], []
            for text in texts:
                own = fixed_spans(text)
                sure.append([{"start": a, "kind": k, "end": b} for a, k, b in own])
                maybe.append([{"start": a, "end": b, "kind": k, "votes": ",".join(map(str, v))} for a, b, k, v in candidate_spans(text, own)])
            return [pa.array(sure, fixed), pa.array(maybe, other)]

        return work

    schema = "fixed array<struct<start: bigint, kind: int, end: bigint>>, candidates array<struct<start: bigint, end: bigint, kind: string, votes: string>>"
    return map_texts(docs, make, schema, text_col)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a span with each vote pattern is private, by expectation-maximisation.

    ``patterns`` has a row per distinct combination of votes.  Labelers are taken as
    independent given the truth; the start trusts each a little more than chance.
    """
    yes, no = patterns == 1, patterns == 0
    truth = np.clip((yes.sum(1) + 0.5) / (yes.sum(1) + no.sum(1) + 1.0), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - truth), counts * truth])
        share = (weight.sum(1) + 1) / (counts.sum() + 2)
        # Chance of a "private" vote, given a vote, for spans that are not and that are.
        rate = (weight @ yes + [[0.2], [0.8]]) / (weight @ (yes | no) + 1.0)
        score = np.log(share)[:, None] + np.log(rate) @ yes.T + np.log(1 - rate) @ no.T
        truth = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return truth


def train(patterns: np.ndarray, counts: np.ndarray, truth: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic classifier on votes, fitted to the estimated truth of all spans."""
    x = np.column_stack([np.ones(len(patterns)), patterns == 1, patterns == 0]).astype(float)
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(steps):
        w += 2.0 * (x.T @ (share * (truth - 1 / (1 + np.exp(-x @ w)))) - 1e-4 * w)
    return w


def accepted_patterns(found: DataFrame, min_probability: float = 0.5) -> list[str]:
    """Vote patterns whose spans are private; there are at most 3 ** LABELERS patterns, whatever the input."""
    rows = found.select(F.explode("candidates").alias("c")).groupBy("c.votes").count().orderBy("votes").collect()
    if not rows:
        return []
    patterns = np.array([[int(v) for v in r["votes"].split(",")] for r in rows])
    counts = np.array([r["count"] for r in rows], float)
    weights = train(patterns, counts, estimate(patterns, counts))
    x = np.column_stack([np.ones(len(patterns)), patterns == 1, patterns == 0])
    return [r["votes"] for r, score in zip(rows, x @ weights, strict=True) if 1 / (1 + np.exp(-score)) >= min_probability]


def find_private(docs: DataFrame) -> DataFrame:
    """Replace the text of ``docs`` by ``fixed`` and ``added``, the private spans of each row.

    Every span of a fixed pattern stays.  Rows with null or empty text have none.
    """
    found = stored(spans(docs))
    good = F.array(*map(F.lit, accepted_patterns(found))).cast("array<string>")
    added = F.filter("candidates", lambda c: F.array_contains(good, c["votes"]))
    return found.withColumn("added", added).drop("candidates")


def private_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private(documents(spark, source_dir).select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    label = lambda kind, s: F.concat_ws(":", kind, s["start"].cast("string"), s["end"].cast("string"))
    base = F.transform("fixed", lambda s: label(F.get(names, s["kind"]), s))
    both = F.concat(
        F.transform("fixed", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("rank"), label(F.get(names, s["kind"]), s).alias("label"))),
        F.transform("added", lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), label(s["kind"], s).alias("label"))),
    )
    kinds = F.transform("fixed", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("bigint").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform(F.array_sort(both), lambda s: s["label"]), ",").alias("spans"),
        F.size("added").cast("bigint").alias("n_added"),
    )
