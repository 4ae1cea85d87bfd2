"""Byte-level BPE: encode whole texts to token ids and decode ids back to bytes.

Texts are cut into slices without a regular expression.  Every code point gets a
class; every class is a small function from the state before a character to the
state after it.  Such functions compose associatively, so a parallel prefix scan over
whole arrays gives the state at every position, and from it the slice starts.  Each
distinct slice is merged once per worker and cached.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import unicodedata
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letrado.llm.tables import documents, map_texts

RANK_FILE = "byte_bpe_50k.tiktoken"

# Distinct slices a worker remembers before it starts afresh.
CACHE_SLICES = 100_000

# Slices of more bytes merge one by one.
LONG_SLICE = 100

NO_PAIR = 1 << 30

# Slices that are looked up together.
BLOCK_SLICES = 50_000

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Code points that count as white space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Character symbols, after looking at most two characters ahead:
# letter, number, other, white space before white space or the end, a space before
# something else, other white space before something else, an apostrophe that can begin
# an ending of one letter ('s 't 'm 'd) or of two ('re 've 'll).
LETTER, NUMBER, OTHER, SPACES, PREFIX, LONE, SHORT_END, LONG_END = range(8)

# States: what the next character may join.
NOTHING, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_PREFIX, ONE_LEFT, TWO_LEFT = range(8)


def _step(symbol: int, state: int) -> tuple[int, bool]:
    """The state after a character and whether the character begins a slice."""
    if symbol == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (NOTHING if state == ONE_LEFT else ONE_LEFT), False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_PREFIX)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, AFTER_PREFIX)
    if symbol == SPACES:
        return IN_SPACES, state != IN_SPACES
    if symbol == PREFIX:
        return AFTER_PREFIX, True
    if symbol == LONE:
        return NOTHING, True
    if state in (IN_OTHERS, AFTER_PREFIX):
        return IN_OTHERS, False
    return {OTHER: IN_OTHERS, SHORT_END: ONE_LEFT, LONG_END: TWO_LEFT}[symbol], True


@cache
def _scan_tables() -> tuple[bytes, bytes, np.ndarray, bytes, bytes]:
    """Byte tables for ``bytes.translate``, which looks up a whole array at once.

    Start flag by ``8 * symbol + state``; function of each symbol; constant function of
    each state; composition by ``16 * late + early``; final state of a function, 255 if
    it still depends on the state before.
    """
    functions = [tuple(_step(symbol, state)[0] for state in range(8)) for symbol in range(8)]
    functions = list(dict.fromkeys([*functions, *((state,) * 8 for state in range(8))]))
    for f in functions:  # grows until composition leads to nothing new
        for g in list(functions):
            for h in (tuple(f[x] for x in g), tuple(g[x] for x in f)):
                if h not in functions:
                    functions.append(h)
    number = {f: i for i, f in enumerate(functions)}
    starts, of_symbol, then, final = bytearray(256), bytearray(256), bytearray(256), bytearray([255]) * 256
    for symbol in range(8):
        of_symbol[symbol] = number[tuple(_step(symbol, state)[0] for state in range(8))]
        for state in range(8):
            starts[8 * symbol + state] = _step(symbol, state)[1]
    for late, i in number.items():
        final[i] = late[0] if len(set(late)) == 1 else 255
        for early, j in number.items():
            then[16 * i + j] = number[tuple(late[x] for x in early)]
    constant = np.array([number[(state,) * 8] for state in range(8)], np.uint8)
    return bytes(starts), bytes(of_symbol), constant, bytes(then), bytes(final)


def _look_up(table: bytes, keys: np.ndarray) -> np.ndarray:
    return np.frombuffer(keys.tobytes().translate(table), np.uint8)


@cache
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACES for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACES
    return table


def slice_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Positions where slices begin in concatenated texts.

    ``codes`` holds code points; ``text_starts`` the positions where non-empty texts begin.
    """
    starts, of_symbol, constant, then, final = _scan_tables()
    n = len(codes)
    if not n:
        return np.empty(0, np.int64)
    kind = np.take(_classes(), codes)
    first = np.zeros(n + 1, bool)
    first[text_starts] = first[n] = True
    space = kind == SPACES
    before_other = np.zeros(n, bool)
    before_other[:-1] = ~space[1:]
    before_other &= ~first[1:]
    symbol = kind.copy()
    symbol[space & before_other] = LONE
    symbol[(codes == 0x20) & before_other] = PREFIX
    marks = np.flatnonzero(codes == 0x27)
    if len(marks):
        room = np.concatenate([codes, np.zeros(2, codes.dtype)])
        a, b = room[marks + 1], room[marks + 2]
        inside = ~first[marks + 1]
        two = inside & ~first[np.minimum(marks + 2, n)]
        a, b = np.where(inside, a, 0), np.where(two, b, 0)
        symbol[marks[np.isin(a, [ord(c) for c in "stmd"])]] = SHORT_END
        pairs = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
        symbol[marks[pairs]] = LONG_END
    f = _look_up(of_symbol, symbol).copy()
    after_nothing = np.array([_step(s, NOTHING)[0] for s in range(8)])
    f[text_starts] = constant[after_nothing[symbol[text_starts]]]
    # Each round doubles how far back a function reaches; a few rounds make all constant.
    reach, state = 1, _look_up(final, f)
    while reach < n and state.max() == 255:
        f[reach:] = _look_up(then, 16 * f[reach:] + f[:-reach])
        state, reach = _look_up(final, f), 2 * reach
    before = np.empty(n, np.uint8)
    before[0] = NOTHING
    before[1:] = state[:-1]
    begins = _look_up(starts, 8 * symbol + before).copy()
    begins[text_starts] = True
    return np.flatnonzero(begins)


def equal_slices(codes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the distinct slices between ``cuts``, and for each slice which of them it equals.

    Slices are sorted by a polynomial hash, then compared with their representative
    character by character; should a hash ever mislead, every slice stands for itself.
    """
    n, count = len(codes), len(cuts) - 1
    up = np.cumprod(np.full(n, HASH_BASE, np.uint64))
    down = np.cumprod(np.full(n, pow(int(HASH_BASE), -1, 1 << 64), np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * up, out=sums[1:])
    hashes = (sums[cuts[1:]] - sums[cuts[:-1]]) * down[cuts[:-1]]
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    lengths, like = np.diff(cuts), first[same]
    if (lengths == lengths[like]).all():
        twin = np.repeat(cuts[like] - cuts[:-1], lengths) + np.arange(n)
        if (codes == codes[twin]).all():
            return first, same
    return np.arange(count), np.arange(count)


class Vocabulary:
    """Merge ranks of one tokenizer, with a cache of merged slices."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines()) if a}
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])
        self.pairs = {
            (ranks[token[:i]], ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        keys = np.array([(a << 32) + b for a, b in self.pairs])
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.fromiter(self.pairs.values(), np.int64)[order]
        self.known: dict[str, bytes] = {}

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids (as int32 bytes) of non-empty slices.

        In each slice the lowest-ranked pair merges first, the leftmost of equals; all
        slices take a step together.
        """
        out: list[bytes] = [b""] * len(pieces)
        own = [i for i, piece in enumerate(pieces) if len(piece) <= LONG_SLICE]
        for i, piece in enumerate(pieces):
            if len(piece) > LONG_SLICE:
                out[i] = self._merge_long(self.byte_ids[np.frombuffer(piece, np.uint8)].tolist())
        if not own:
            return out
        sizes = np.array([len(pieces[i]) for i in own])
        ids = self.byte_ids[np.frombuffer(b"".join(pieces[i] for i in own), np.uint8)]
        who = np.repeat(np.arange(len(own)), sizes)
        rank = np.full(len(ids), NO_PAIR)
        near = np.flatnonzero(who[:-1] == who[1:])
        rank[near] = self._ranks_of(ids[near], ids[near + 1])
        done_ids, done_who = [], []
        while len(ids):
            firsts = np.flatnonzero(np.diff(who, prepend=-1))
            low = np.minimum.reduceat((rank << 32) + np.arange(len(ids)), firsts)
            ended = (low >> 32) == NO_PAIR
            if ended.any():
                over = np.repeat(ended, np.diff(firsts, append=len(ids)))
                done_ids.append(ids[over])
                done_who.append(who[over])
                # The positions of those that go on, counted without the ended ones.
                shift = np.cumsum(over)
                ids, who, rank, low = ids[~over], who[~over], rank[~over], low[~ended]
                low -= shift[low & 0xFFFFFFFF]
            at = low & 0xFFFFFFFF
            ids[at] = low >> 32
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, who, rank = ids[keep], who[keep], rank[keep]
            at = at - np.arange(len(at))
            for left in (at, at - 1):
                left = left[left >= 0]
                inside = left[left + 1 < len(ids)]
                rank[left] = NO_PAIR
                inside = inside[who[inside] == who[inside + 1]]
                rank[inside] = self._ranks_of(ids[inside], ids[inside + 1])
        who = np.concatenate(done_who)
        order = np.argsort(who, kind="stable")
        data = np.concatenate(done_ids)[order].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.bincount(who, minlength=len(own)))
        for i, a, b in zip(own, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
            out[i] = data[a:b]
        return out

    def _merge_long(self, ids: list[int]) -> bytes:
        """As :meth:`merge` for one slice, with a heap: n log n at any length."""
        n, pairs = len(ids), self.pairs
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(pairs[p], i, *p) for i, p in enumerate(pairwise(ids)) if p in pairs]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two has merged meanwhile
            ids[i], ids[j], right[i] = rank, -1, right[j]
            if right[i] < n:
                left[right[i]] = i
                if (p := (rank, ids[right[i]])) in pairs:
                    heapq.heappush(heap, (pairs[p], i, *p))
            if left[i] >= 0 and (p := (ids[left[i]], rank)) in pairs:
                heapq.heappush(heap, (pairs[p], left[i], *p))
        return np.array([x for x in ids if x >= 0], np.int32).tobytes()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offsets (one more than texts) where each text's ids begin."""
        ends = np.cumsum([0, *map(len, texts)])
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        starts = slice_starts(codes, np.unique(ends[:-1][np.diff(ends) > 0]))
        cuts = np.append(starts, len(joined))
        ids, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for at in range(0, len(starts), BLOCK_SLICES):
            some = self._encode_slices(joined, codes, cuts[at : at + BLOCK_SLICES + 1])
            ids.append(some[0])
            sizes.append(some[1])
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))[np.searchsorted(starts, ends)]

    def _encode_slices(self, joined: str, codes: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive slices and how many each has; equal slices are looked up once."""
        first, same = equal_slices(codes[cuts[0] : cuts[-1]], cuts - cuts[0])
        known = self.known
        if len(known) > CACHE_SLICES:
            known.clear()
        pieces = [joined[a:b] for a, b in zip(cuts[first].tolist(), cuts[first + 1].tolist(), strict=True)]
        parts = list(map(known.get, pieces))
        new = [i for i, ids in enumerate(parts) if ids is None]
        for i, ids in zip(new, self.merge([pieces[i].encode() for i in new]), strict=True):
            parts[i] = ids
            if len(pieces[i]) <= LONG_SLICE:
                known[pieces[i]] = ids
        own = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        begins = np.cumsum(own) - own
        sizes = own[same]
        shift = begins[same] - (np.cumsum(sizes) - sizes)
        at = np.repeat(shift, sizes) + np.arange(sizes.sum())
        return np.frombuffer(b"".join(parts), np.int32)[at], sizes

    def decode(self, ids: list[int] | None) -> bytes:
        """The bytes the ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, ids or ()))


_LOADED: dict[str, Vocabulary] = {}


def vocabulary(rank_lines: bytes) -> Vocabulary:
    """The vocabulary of a rank file's content, kept while the worker lives."""
    key = hashlib.sha256(rank_lines).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = Vocabulary(rank_lines)
    return _LOADED[key]


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file (under 1 MB); by default the 50k file in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", with_offsets: bool = False) -> DataFrame:
    """Replace the text by ``n_tokens`` and ``token_ids``; other columns pass through.

    ``with_offsets`` adds ``token_starts``, the byte offset of each token in the
    UTF-8 text, so that any run of tokens can be decoded and located.  A null or
    empty text has no tokens.  No special tokens are recognised.
    """

    def make():
        words = vocabulary(ranks)
        lengths = np.array([len(t) for t in words.token_bytes])

        def work(texts: list[str]) -> list[pa.Array]:
            ids, offsets = words.encode(texts)
            lists = [pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))]
            if with_offsets:
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])
                base = np.repeat(ends[offsets[:-1]], np.diff(offsets))
                lists.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array((ends[:-1] - base).astype(np.int32))))
            return lists

        return work

    schema = "n_tokens bigint, token_ids array<int>" + ", token_starts array<int>" * with_offsets
    return map_texts(docs, make, schema, text_col)


def decode(tokens: DataFrame, ranks: bytes, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Replace the ids by the bytes they stand for; null ids give no bytes."""
    keep = [f for f in tokens.schema.fields if f.name != ids_col]
    names = [f.name for f in keep]
    schema = tokens.select(*names, F.lit(b"").alias(out_col)).schema

    def run(batches):
        words = vocabulary(ranks)
        for batch in batches:
            ids = batch.column(len(names))
            for at in range(0, len(ids), 256):
                some = ids.slice(at, 256)
                data = pa.array([words.decode(x) for x in some.to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(at, 256) for i in range(len(names))] + [data], names=[*names, out_col])

    return tokens.select(*names, ids_col).mapInArrow(run, schema)


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document the token count and the digests of its ids and of its decoded bytes."""
    coded = encode(docs.select("doc_id", "text"), ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode(coded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with the 50k vocabulary and decode it again."""
    return round_trip(documents(spark, source_dir), read_ranks())
