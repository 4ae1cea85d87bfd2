"""Passwords, keys and tokens in texts: fixed patterns and a conditional random field.

The field tags the tokens of a run of non-space characters as beginning a secret, inside one
or outside, from their shape, the words around the run and how much the text looks like code
or settings.  Runs are chains of their own, so only those with a digit need decoding.  It
learns from made-up lines, since texts at hand don't say which of their values are secret.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm.tables import documents, map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "model")

OUTSIDE, BEGIN, INSIDE = range(3)

# A secret found by the model has at least this many characters.
MIN_SECRET = 8

# Runs of more tokens are tagged, but train nothing.
LONGEST = 20

RUN = re.compile(r"\S{8,}")
TOKEN = re.compile(r"[^\W_]+|[\W_]", re.ASCII)
WORD = re.compile(r"[^\W\d_]+")

# Hashed features, and how many each token has.
FEATURES, PER_TOKEN = 1 << 15, 14

# Characters of code and settings files.
CODE = "={};<>"


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of what the patterns find, from the left and without overlaps per kind."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _shape(token: str) -> str:
    kinds = "".join("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in token[:64])
    return re.sub(r"(.)\1+", r"\1+", kinds)[:12]


def _features(tokens: list[str], around: tuple[str, ...], code: int) -> np.ndarray:
    """Feature numbers of every token of a run."""
    shapes = [_shape(t) for t in tokens]
    length = sum(map(len, tokens)).bit_length()
    before, after, lead = around
    out = np.empty((len(tokens), PER_TOKEN), np.int32)
    for i, token in enumerate(tokens):
        digits = sum(map(str.isdigit, token))
        left, right = (shapes[i - 1] if i else "^"), (shapes[i + 1] if i + 1 < len(tokens) else "$")
        size = min(len(token), 40) // 4
        variety = len(set(token)) * 4 // max(len(token), 1)
        texts = (
            "bias", f"shape {shapes[i]}", f"size {size}", f"digits {8 * digits // len(token)} {size}", f"variety {variety} {size}",
            f"start {token[:3].lower()}", f"left {left}", f"right {right}", f"left {left} {size}", f"run {length} {len(tokens).bit_length()}",
            f"word before {before}", f"word after {after}", f"lead {lead} {size}", f"code {code} {size}",
        )
        out[i] = [crc32(t.encode()) % FEATURES for t in texts]
    return out


def runs(text: str) -> Iterator[tuple[list[tuple[int, int]], np.ndarray]]:
    """Token places and features of every run of non-space characters that has a digit."""
    code = None
    for m in RUN.finditer(text):
        run = m[0]
        if run.isalpha() or not any(map(str.isdigit, run)):
            continue
        if code is None:
            code = (50 * sum(map(text.count, CODE)) // len(text)).bit_length()
        a, b = m.span()
        left, right = text[max(a - 24, 0) : a], text[b : b + 24]
        words = WORD.findall(left)
        word = WORD.search(right)
        around = (words[-1].lower() if words else "", word[0].lower() if word else "", left.rstrip(" ")[-1:])
        places = [(a + t.start(), a + t.end()) for t in TOKEN.finditer(run)]
        yield places, _features([text[s:e] for s, e in places], around, code)


def tags_of(places: list[tuple[int, int]], secrets: list[tuple[int, int]]) -> list[int]:
    """Tags of tokens, given the places of the secrets."""
    tags = []
    for s, e in places:
        inside = next(((a, b) for a, b in secrets if a <= s and e <= b), None)
        tags.append(OUTSIDE if inside is None else INSIDE if tags and tags[-1] != OUTSIDE and s > inside[0] else BEGIN)
    return tags


# Lines around a secret (S), and around a harmless value (N); W is any word.
SECRET_LINES = (
    "Authorization: Bearer S", "export DEPLOY_KEY=S", "client_secret: 'S'", "postgres://admin:S@db.internal/main", "private key S",
    'auth = "S"', "--password S", "credential: S", 'signing_key = "S"', "my passphrase is S", '{"access": "S"}', "pwd=S;", "W key S W",
)
PLAIN_LINES = (
    "W W N W W", "W, N. W", "W N,", "(N) W", "https://example.org/W/N/index.html", "W.N@example.org W", "W N-W", 'W="N"', "W/W-N.pdf W",
    "<p>W N</p>", '<a href="/W/N">W</a>', "W(N);</W><W>W", 'W W="</p>";W(N);</W></W><W>', "W.</div><W><h1>W", "W:Npx;W:N%;", "WN W", "| N | W |", "W = N;", "https://W.example.com/W-W-W-N",
)


def made_up_lines(n: int = 4000, seed: int = 7) -> list[tuple[str, list[tuple[int, int]]]]:
    """Lines with invented secrets or harmless values, and the places of the secrets."""
    rng = random.Random(seed)
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = (letters + letters.upper() + digits, letters + digits, digits + "abcdef", letters.upper() + digits, letters + letters.upper() + digits + "-_/+")

    def some(alphabet: str, least: int, most: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(least, most)))

    def fill(line: str) -> str:
        return re.sub("W", lambda _: rng.choice((str, str.title))(some(letters, 2, 12)), line)

    out = []
    for _ in range(n):
        if rng.random() < 0.4:
            value = rng.choice(("", "", "sk_live_", "ghp_", "key-")) + some(rng.choice(alphabets), 16, 48)
            before, after = map(fill, rng.choice(SECRET_LINES).split("S"))
            out.append((before + value + after, [(len(before), len(before) + len(value))]))
        else:
            number = some(digits, 1, 20)
            date = f"{some(digits, 4, 4)}-{some(digits, 2, 2)}-{some(digits, 2, 2)}"
            value = rng.choice((number, number, date, f"{date}T{some(digits, 2, 2)}:{some(digits, 2, 2)}Z", f"{number[:3]}.{number[:2]}.1.{number[-2:]}", f"+{number} {number[:3]}", f"{number[:4]}-{number[-4:]}-{number[:4]}"))
            out.append((fill(rng.choice(PLAIN_LINES).replace("N", value)), []))
    return out


class ChainField:
    """A linear-chain conditional random field over three tags."""

    def __init__(self, weights: np.ndarray | None = None, steps: np.ndarray | None = None):
        self.weights = np.zeros((FEATURES, 3)) if weights is None else weights
        self.steps = np.zeros((3, 3)) if steps is None else steps

    @staticmethod
    def _rules() -> tuple[np.ndarray, np.ndarray]:
        # A secret's inside follows its beginning or its inside alone.
        first, step = np.zeros(3), np.zeros((3, 3))
        first[INSIDE] = step[OUTSIDE, INSIDE] = -1e9
        return first, step

    def fit(self, chains: list[tuple[np.ndarray, list[int]]], rounds: int = 50, rate: float = 0.3, decay: float = 1e-4) -> ChainField:
        """Maximise the likelihood of tagged chains by adaptive gradient steps."""
        count, longest = len(chains), max(len(tags) for _, tags in chains)
        features = np.zeros((count, longest, PER_TOKEN), np.int32)
        tags, real = np.zeros((count, longest), int), np.zeros((count, longest), bool)
        for i, (f, t) in enumerate(chains):
            features[i, : len(t)], tags[i, : len(t)], real[i, : len(t)] = f, t, True
        flat, one = features[real], np.eye(3)
        first, rule = self._rules()
        pairs = real[:, 1:]
        seen = np.zeros((3, 3))
        np.add.at(seen, (tags[:, :-1][pairs], tags[:, 1:][pairs]), 1)
        past_w, past_s = np.full_like(self.weights, 1e-6), np.full((3, 3), 1e-6)
        for _ in range(rounds):
            emit = np.zeros((count, longest, 3))
            emit[real] = self.weights[flat].sum(1)
            step = self.steps + rule
            ahead, back = np.empty_like(emit), np.zeros_like(emit)
            ahead[:, 0] = emit[:, 0] + first
            for t in range(1, longest):
                new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + step, axis=1) + emit[:, t]
                ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                new = np.logaddexp.reduce(step + (emit[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(real[:, t + 1, None], new, 0)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)
            likely = np.exp(ahead + back - total[:, None, None])[real]
            both = ahead[:, :-1, :, None] + step + (emit[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None]
            error = (one[tags[real]] - likely) / count
            change = np.stack([np.bincount(flat.ravel(), np.repeat(error[:, k], PER_TOKEN), FEATURES) for k in range(3)], 1) - decay * self.weights
            turn = (seen - np.exp(both[pairs]).sum(0)) / count
            past_w += change**2
            past_s += turn**2
            self.weights += rate * change / np.sqrt(past_w)
            self.steps += rate * turn / np.sqrt(past_s)
        return self

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest tags of one chain (Viterbi)."""
        emit = self.weights[features].sum(1)
        first, step = self._rules()
        step = step + self.steps
        best, came = emit[0] + first, []
        for scores in emit[1:]:
            ways = best[:, None] + step
            came.append(ways.argmax(0))
            best = ways.max(0) + scores
        tags = [int(best.argmax())]
        for ways in reversed(came):
            tags.append(int(ways[tags[-1]]))
        return tags[::-1]


def train(lines: list[tuple[str, list[tuple[int, int]]]]) -> ChainField:
    """A field fitted on lines with the places of their secrets."""
    chains = [(f, tags_of(places, secrets)) for line, secrets in lines for places, f in runs(line) if len(places) <= LONGEST]
    return ChainField().fit(chains)


def secrets_in(text: str, field: ChainField) -> list[tuple[int, int, str]]:
    """All spans of a text: what the patterns find, and what the field finds besides."""
    spans = fixed_spans(text)
    added = []
    for places, features in runs(text):
        start = end = None
        for (a, b), tag in [*zip(places, field.decode(features), strict=True), ((0, 0), OUTSIDE)]:
            if tag != INSIDE and start is not None:
                if end - start >= MIN_SECRET and all(e <= start or s >= end for s, e, _ in spans):
                    added.append((start, end, "model"))
                start = None
            if tag == BEGIN:
                start = a
            end = b
    return sorted(spans + added, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, field: ChainField) -> DataFrame:
    """Replace ``text`` by ``secrets``, an array of start, end (code points) and kind; other columns pass through.

    A null or empty text has none.
    """
    weights = docs.sparkSession.sparkContext.broadcast((field.weights.astype(np.float32), field.steps))

    def make():
        model = ChainField(*weights.value)

        def work(texts: list[str]) -> list[pa.Array]:
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in secrets_in(text, model)] for text in texts]
            return [pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))]

        return work

    return map_texts(docs, make, "secrets array<struct<start int, end int, kind string>>")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, and where they stand."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    found = find_secrets(docs, train(made_up_lines()))

    def kept(kind: str):
        return F.filter("secrets", lambda s: s.kind == kind)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *[F.size(kept(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(F.filter("secrets", lambda s: s.kind != "model")).cast("binary"), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
        F.size("secrets").cast("bigint").alias("n_spans"),
    )
