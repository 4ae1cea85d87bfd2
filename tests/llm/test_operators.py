"""Text operators on small rows against brute force, with nulls, empty and repeated rows and extra columns."""

from __future__ import annotations

import base64
import contextlib
import hashlib
import io
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from letrado.llm import bpe, contamination, line_templates, near_copies, pages, private, quality, repeats, rules, token_totals

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ré", "st"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [prose(rng, rng.randint(60, 160)) for _ in range(12)]
    near = [t.replace(t.split()[30], "changed", 1) for t in base[:4]]
    passage = prose(rng, 70)
    mixed = [base[5] + "\n" + passage, passage + " " + base[6], "x" * 450, "Short one.", "?!", "", None, None, base[0], base[0]]
    return base + near + mixed


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``n_words``, ``key`` and ``label`` clash with names that operators use; the last row repeats exactly."""
    rows = [(i if i < len(texts) - 2 else len(texts) - 2, t, None if i % 7 == 0 else "en", "s", i, "k") for i, t in enumerate(texts)]
    rows[3] = (None, *rows[3][1:])
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words bigint, key string")


def by_text(df, *columns):
    out = defaultdict(list)
    for r in df.collect():
        out[r["doc_id"]].append(tuple(r[c] for c in columns))
    return out


def test_bpe_as_the_reference_library(spark, docs, texts):
    raw = bpe.read_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    odd = ["".join(rng.choice(" \n\t'strevlmd'  aZ9é²　,.!ß́😀\r") for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    odd += ["a" * 5000 + "bc" * 3000, "'" * 400, " " * 1000]
    ids, ends = bpe.vocabulary(raw).encode(odd)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == own.encode_ordinary_batch(odd)
    coded = bpe.encode(docs.select("doc_id", "text"), raw, with_offsets=True)
    decoded = bpe.decode(coded, raw)
    assert sorted(bytes(r.decoded) for r in decoded.collect()) == sorted((t or "").encode() for t in texts)
    for r in coded.collect():
        assert r.n_tokens == len(r.token_ids) == len(r.token_starts)


def test_repeated_strings(spark, docs, texts):
    for length in (20, 200):
        data = [(t or "").encode() for t in texts]
        count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
        want = []
        for d in data:
            gone = np.zeros(len(d), bool)
            for i in range(len(d) - length + 1):
                if count[d[i : i + length]] > 1:
                    gone[i : i + length] = True
            want.append((len(d), int(gone.sum()), np.frombuffer(d, np.uint8)[~gone].tobytes()))
        got = [(r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(docs, length).collect()]
        assert sorted(got) == sorted(want)


def test_large_groups_of_stretches_give_the_same(docs, monkeypatch):
    want = sorted(map(str, repeats.remove_repeats(docs).collect()))
    monkeypatch.setattr(repeats, "LARGE_GROUP", 1)
    assert sorted(map(str, repeats.remove_repeats(docs).collect())) == want


def test_near_copies(spark, docs, texts):
    got = by_text(near_copies.classes(docs), "class_id", "class_size")
    last = len(texts) - 2
    assert got[0] == [(0, 4)] and got[12] == [(0, 4)] and got[last] == [(0, 4)] * 2
    assert got[1] == got[13] == [(1, 2)]
    assert got[8] == [(8, 1)]
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sum(r.text == texts[0] for r in kept.collect()) == 1


def test_near_copies_around_a_missing_text(spark, monkeypatch):
    """Copies of a text, some with so many changes that only a few others resemble them."""
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 8)
    rng = random.Random(8)
    base, copies = prose(rng, 150).split(), []
    for i in range(120):
        words = list(copies[-1] if i % 3 == 2 else base)
        for _ in range(rng.randint(0, 2) if i % 3 == 2 else rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        copies.append(words)
    bags = [Counter(zip(*[c[k:] for k in range(5)], strict=False)) for c in copies]
    want = list(range(len(bags)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if (a & b).total() >= 0.8 * (a | b).total():
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    assert 5 < len(set(want)) < 100
    rows = spark.createDataFrame([(i, " ".join(c)) for i, c in enumerate(copies)], "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in near_copies.classes(rows).collect()}
    assert [got[i] for i in range(len(want))] == want


def test_connected_groups(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(1000, 1060)]
    want = {x: x for e in edges for x in e}
    for a, b in edges:
        low, high = sorted((want[a], want[b]))
        want = {x: low if w == high else w for x, w in want.items()}
    got = near_copies.components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted((r.node, r.label) for r in got) == sorted((x, w) for x, w in want.items() if x != w)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    a, b = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    words = np.arange(1, 401, dtype=np.uint64)
    best = near_copies.signatures(2, np.repeat([0, 1], 400), np.tile(words, 2), np.concatenate([a, b]), 4000)
    assert abs((best[0] == best[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_benchmark_hits(spark, docs, texts):
    items = [("10", " ".join(texts[5].split()[20:35])), ("9", texts[6][:300]), ("8", "short one"), ("7", None), ("6", "!!"), ("9b", texts[6][:300])]
    windows = defaultdict(set)
    for i, t in items:
        w = WORD.findall((t or "").lower())
        for k in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[k : k + 10])].add(i)
    want = []
    for t in texts:
        w, hit, found = WORD.findall((t or "").lower()), set(), set()
        for window, ids in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        want.append((len(w), len(hit), sorted(found)))
    got = contamination.hits(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted((r.n_words, r.n_hit, r.item_ids) for r in got.collect()) == sorted(want)


def test_short_benchmark_items_leave_clean_documents(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("a", "Yes."), ("b", passage), ("c", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["Yes, the train left at noon.", "Yes!", f"So {passage} and more words than the passage has, yes, by far and then some", "None of it.", None]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 3, 4]


def test_proximity_matches(spark):
    items = spark.createDataFrame([("a", "one two three four")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x one two three four"), (2, "four one x two three"), (3, "one two"), (4, "one two three" + " x" * 9 + " four")], "doc_id bigint, text string")
    _, places, index = contamination.indexed(docs, items)
    assert {r.doc_id for r in contamination.phrases(index, places).collect()} == {1}
    assert {r.doc_id for r in contamination.proximities(index, places).collect()} == {1, 2}


def test_benchmark_items_without_an_id_and_repeated_rows(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so {passage}"), (1, f"so {passage}"), (2, passage[:30])], "doc_id bigint, text string")
    found = contamination.hits(docs, spark.createDataFrame([(None, passage)], "item_id string, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found.collect()) == [(1, 12, 11, [""]), (1, 12, 11, [""]), (2, 7, 0, [])]


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(2)
    footer = "Printed on page {} of the daily paper"
    rows = [(i, f"{prose(rng, 30)}.\n{footer.format(i)}\n{prose(rng, 30)}.") for i in range(12)]
    copy = prose(rng, 20) + ".\n" + prose(rng, 25) + "."
    rows += [(20 + i, copy) for i in range(15)] + [(50, None), (51, ""), (52, "\n\n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(docs).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        assert got[i] == (("\n".join([lines[0], lines[2]]), 1) if i < 12 else (text, 0))


def test_recurring_lines_go_from_copies_too(spark):
    rng = random.Random(3)
    footer = "Read more in the daily paper"
    page = f"{prose(rng, 30)}.\n{prose(rng, 25)}."
    own = [f"{prose(rng, 30)}.\n{prose(rng, 30)}." for _ in range(12)] + [page] * 40
    docs = spark.createDataFrame([(i, f"{t}\n{footer}") for i, t in enumerate(own)], "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: (t, 1) for i, t in enumerate(own)}


def test_passages_go_from_short_texts_whatever_their_words(spark):
    """Twelve texts of a few words below passages of several sentences, and near copies with other line breaks."""
    rng = random.Random(7)
    passages = [". ".join(prose(rng, 8) for _ in range(3)) + "." for _ in range(8)]
    rows = [(100 * k + i, f"{prose(rng, 12)}.\n{p}") for k, p in enumerate(passages) for i in range(12)]
    page = prose(rng, 200).split()
    for i in range(30):
        words = [f"new{i}" if j == 7 * i % 200 else w for j, w in enumerate(page)]
        rows.append((2000 + i, "\n".join([" ".join(words[:90]), " ".join(words[90 : 120 + i]), " ".join(words[120 + i :])])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: (t.split("\n")[0], 1) if i < 2000 else (t, 0) for i, t in rows}


def test_long_lines_need_fewer_documents(spark):
    rng = random.Random(9)
    rows = []
    for n_words, n_docs in ((60, 2), (60, 1), (25, 4), (25, 3), (8, 10), (8, 9)):
        line = prose(rng, n_words)
        rows += [(len(rows) + i, f"{prose(rng, 40)}.\n{line}", n_docs >= min(10, max(2, 100 / n_words))) for i in range(n_docs)]
    copy = prose(rng, 70) + "\n" + prose(rng, 80)
    rows += [(100 + i, copy, False) for i in range(5)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: t.split("\n")[0] if gone else t for i, t, gone in rows}


def test_words_of_lines_are_shuffled_once(spark):
    """Numbers and rare words at the same place are one variable field."""
    lines = [f"sent from the desk of {who} on a quiet day" for who in ("12", "34", "56", "ann", "bob")]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    seen = line_templates.split_lines(docs).select("key", F.inline("lines"))
    templates = line_templates.line_templates(docs, seen, seen.select("leaf", F.lit(3).alias("needed")).distinct())
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        templates.explain()
    assert out.getvalue().count("Generate posexplode") == 1
    assert len({r.template for r in templates.collect()}) == 1


def test_recurring_lines_do_not_depend_on_the_order_of_rows(spark):
    """A chain of texts, each a little different from the one before, and odd texts with the same lines."""
    rng = random.Random(11)
    words, lines, rows = prose(rng, 60).split(), [prose(rng, 8) for _ in range(6)], []
    for i in range(150):
        words[rng.randrange(60)] = f"new{i}"
        rows.append((i, "\n".join([" ".join(words), *rng.sample(lines, 3)])))
    rows += [(i, "\n".join([prose(rng, rng.randint(0, 5)), lines[i % 6]])) for i in range(150, 165)]
    results = set()
    for parts in (1, 3, 7):
        rng.shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts)
        results.add(str(sorted(map(tuple, line_templates.drop_recurring_lines(docs, 20).collect()))))
    assert len(results) == 1


def test_rules_and_scores(spark, docs):
    rng = random.Random(6)
    good = [(i, prose(rng, rng.randint(60, 200)), 1) for i in range(100, 180)]
    bad = [(i, " ".join(w + rng.choice(["###", "$$$", "|"]) for w in prose(rng, 90).split()), 0) for i in range(200, 230)]
    every = spark.createDataFrame([r[:2] for r in good + bad] + [(1, None), (2, ""), (3, "a b c " * 40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in good + bad], "doc_id bigint, quality int")
    kept = {r.doc_id: r.kept for r in rules.judge(every, labels).collect()}
    assert all(kept[r[0]] for r in good) and not any(kept[r[0]] for r in bad) and not (kept[1] or kept[2] or kept[3])
    scores = {r.doc_id: r.score for r in quality.score_quality(every, labels.where("doc_id % 3 != 0")).collect()}
    assert np.mean([(scores[r[0]] >= 0.7) == r[2] for r in good + bad if r[0] % 3 == 0]) > 0.9
    none = labels.where("doc_id < 0")
    assert all(r.score == 0.5 for r in quality.score_quality(docs.select("doc_id", "text"), none).collect())
    assert rules.keep_good(docs, none).columns == docs.columns


def test_every_labelled_row_shapes_the_rules(spark):
    # More rows than the trees need, one of them with a ratio that no other has.
    rows = spark.range(60_000).select(rules.F.col("id").alias("doc_id"), *[rules.F.when(rules.F.col("id") == 777, i + 5.0).otherwise(rules.F.col("id") % 50 / 50).alias(r) for i, r in enumerate(rules.RATIOS)])
    low, high = rules.usual_range(rows)
    assert (low == 0).all() and (high == 0.98).all()
    forest = rules.IsolationForest.fit(rows, 60_000, low, high)
    # Only a tree that this one row takes part in has a split.
    assert (np.isfinite(forest.split).any(axis=1)).sum() == 1
    assert rules.calibrated_limit(np.array([0.5, 0.9, 0.7]), np.array([1000.0, 0, 2]), np.array([0.0, 5, 9])) == pytest.approx(0.6)


def test_text_counts_by_hand():
    counts = dict(zip(rules.COUNTS, rules.text_counts("a b c x\na b c y |\n\na b c x"), strict=True))
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"]) == (12, 14, 1, 1)
    assert rules.text_counts("a b c a b c")[4] == 6 and rules.text_counts("a a a a")[4] == 4 and rules.text_counts("")[0] == 0


# Made-up personal data for this test.
PRIVATE = "Mail ann.b@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.7 not 10.0.0.999"


def test_private_spans(spark):
    emails = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choice("ab.@-@ c.") for _ in range(14))
        assert [m.span() for m in emails.finditer(text)] == [(a, b) for a, k, b in private.fixed_spans(text) if k == 0]
    found = [(private.KINDS[k], PRIVATE[a:b]) for a, k, b in private.fixed_spans(PRIVATE)]
    assert found == [("email", "ann.b@mail.example.com"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.7")]
    assert private.fixed_spans("a" * 200_000 + "@") == []
    rows = spark.createDataFrame([(1, PRIVATE), (2, None), (3, "password=a8f1bd23ba5a9fda5142")], "doc_id bigint, text string")
    got = {r.doc_id: (len(r.fixed), [(s.start, s.end) for s in r.added]) for r in private.find_private(rows).collect()}
    assert got == {1: (4, []), 2: (0, []), 3: (0, [(0, 29)])}


def test_digits_inside_a_secret_belong_to_it():
    # A made-up secret.
    text = "token: ab4539148803436467cd"
    assert [(text[a:b], kind) for a, b, kind, _ in private.candidate_spans(text, [])] == [("ab4539148803436467cd", "secret")]
    assert [kind for *_, kind, _ in private.candidate_spans("pay 4539148803436467 now", [])] == ["card"]


def test_documents_without_an_id_are_scored_and_not_held_out(spark, tmp_path):
    rows = [(None, "one two"), (3, None), (4, "one two three")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(None, 1), (4, 0)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    got = quality.scored_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in got} == {None: False, 3: zlib.crc32(b"3") % 4 == 2, 4: zlib.crc32(b"4") % 4 == 2}
    assert all(0 <= r.score <= 1 for r in got)


# A made-up page with the parts that surround an article.
PAGE = """<html><head><title>T</title><script>var a="<p>no</p>"</script></head><body><header>Site</header><nav><ul><li>Home<li>News</ul></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>Head &amp; tail</h1><p>First <b>bold</b> line,
 continued.<p>Second&nbsp;line.<div class="ad">Buy!</div></article><div id="comments"><p>Nice, long and pointless comment.</p></div><form>Name</form><footer>End</footer>"""


def test_page_text(spark):
    want = "Head & tail\nFirst bold line, continued.\nSecond line."
    plain = PAGE.replace("article>", "div>")
    rows = spark.createDataFrame([(1, PAGE), (2, plain), (3, None), (4, ""), (5, "<nav>x</nav>"), (6, "<p>open <!-- cut")], "page_id bigint, html string")
    assert {r.page_id: r.text for r in pages.extract(rows).collect()} == {1: want, 2: want, 3: "", 4: "", 5: "", 6: "open"}


def test_page_text_without_a_marked_article_is_whole():
    rng = random.Random(10)
    long = [prose(rng, 80) + ", so. It ends." for _ in range(6)]
    body = "<div class=body>" + "".join(f"<p>{t}</p>" for t in long) + "</div>"
    items = "<ul>" + "".join(f"<li>{t}</li>" for t in long) + "</ul>"
    want = "\n".join(["Title", "Intro.", *long, "Closing."])
    for middle in (body, items):
        parts = f"<h1>Title</h1><p>Intro.</p>{middle}<p>Closing.</p>"
        assert pages.main_text(f"<body><div>Home</div><div>{parts}</div><div>Imprint</div></body>") == want
        assert pages.main_text(f"<body><div>Home</div>{parts}<div>Imprint</div></body>") == want
    assert pages.main_text(f"<section><h1>Title</h1><p>Intro.</p></section><div>Share</div>{body}") == "\n".join(["Title", "Intro.", *long])


def test_page_text_by_whole_class_names_and_browser_quotes():
    paragraphs = [f"Part {i} of the text, which goes on. And ends." for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in paragraphs)
    want = "\n".join(paragraphs)
    for names in ("content no-sidebar", "site has-banner", "banner-page"):
        assert pages.main_text(f'<body><div class="{names}"><h1>Title</h1>{body}<div class="top-banner">Buy!</div></div></body>') == f"Title\n{want}"
    notice = "We use cookies, as most do. Read on. " * 20
    assert pages.main_text(f"<body><div class=cookie-notice><p>{notice}</div><article>{body}</article></body>") == want
    comments = "<p>A long comment, so long. Very long.</p>" * 20
    assert pages.main_text(f"<body><div>{body}</div><div class=comment-list>{comments}</div></body>") == want
    odd = body.replace("<p>", "<p title=it's>", 1).replace("<p>", '<p data-id=ad title="a > b">', 1)
    assert pages.main_text(f"<body><div>{odd}</div></body>") == want


def test_deeply_nested_pages_take_time_in_proportion():
    assert pages.main_text("<div>a, b. " * 100_000).count("\n") == 99_999
    assert pages.main_text("<ul><li>" * 50_000 + "End.") == "End."


def test_token_totals_follow_changes(spark, tmp_path):
    store = token_totals.TokenTotals(spark, str(tmp_path))
    schema = "doc_id string, source string, lang string, tokenizer string, n_tokens bigint, op string"
    first = spark.createDataFrame([("1", "a", "en", "t", 10, "upsert"), ("2", "a", None, "t", 5, "upsert"), ("3", "b", "en", "t", 7, "upsert")], schema)
    second = spark.createDataFrame([("1", "b", "en", "t", 12, "upsert"), ("2", None, None, "t", None, "delete"), ("9", "a", "en", "t", None, "delete")], schema)
    assert store.commit(1, first) and not store.commit(1, first)
    assert {tuple(r) for r in store.totals().collect()} == {("a", "en", "t", 1, 10), ("a", None, "t", 1, 5), ("b", "en", "t", 1, 7)}
    assert store.commit(2, second) and not store.commit(2, second)
    assert {tuple(r) for r in store.totals().collect()} == {("b", "en", "t", 2, 19)}


def test_token_totals_count_every_document(spark, tmp_path):
    rows = [(None, "a b"), (None, "a b"), (None, "c"), (1, "a b c"), (1, "a b c"), (1, "d"), (2, None)]
    spark.createDataFrame([(*r, "en", "s") for r in rows], "doc_id bigint, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    (total,) = token_totals.corpus_token_totals(spark, str(tmp_path)).collect()
    assert (total.documents, total.tokens) == (6, 2 + 2 + 1 + 3 + 1)


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id bigint, quality int")
    items = spark.createDataFrame([], "item_id string, text string")
    assert repeats.remove_repeats(none).count() == near_copies.classes(none).count() == contamination.hits(none, items).count() == 0
    assert line_templates.drop_recurring_lines(none).count() == rules.judge(none.select("doc_id", "text"), labels).count() == 0
    assert private.find_private(none.select("doc_id", "text")).count() == bpe.round_trip(none, bpe.read_ranks()).count() == 0
    assert hashlib.sha256(b"").hexdigest() == bpe.round_trip(docs.where("text = ''"), bpe.read_ranks()).first().ids_sha256


def test_columns_named_like_computed_ones_give_way(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, 80) if i % 2 else "# " * 90, 5, 5.0, "a", "b", True, "p", "x") for i in range(40)]
    every = spark.createDataFrame(rows, "doc_id bigint, text string, N_Words bigint, symbols double, score string, n_tokens string, kept boolean, fixed string, note string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    judged = rules.judge(every, labels)
    assert "note" in judged.columns and {r.n_words for r in judged.collect()} == {80, 90}
    scored = quality.score_quality(every, labels).collect()
    assert all((r.score > 0.5) == bool(r.doc_id % 2) and r.note == "x" for r in scored)
    tokens = bpe.encode(every, bpe.read_ranks()).collect()
    assert all(r.n_tokens == len(r.token_ids) > 0 and r.note == "x" for r in tokens)
    assert all(r.fixed == [] and r.note == "x" for r in private.find_private(every).collect())
    html = spark.createDataFrame([("<article><p>One.</p></article>", "old", "x")], "html string, text string, note string")
    assert [tuple(r) for r in pages.extract(html).select("text", "note").collect()] == [("One.", "x")]


def test_sample_is_the_same_as_without_leaving_out_hashes(spark):
    ids = spark.range(5000).selectExpr("id as doc_id", "cast(id as double) as value")
    labels = ids.selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    values, label = rules.labelled_sample(ids, labels, "quality", ["value"], 300)
    lowest = [r.doc_id for r in ids.orderBy(rules.F.xxhash64("doc_id")).limit(300).collect()]
    assert values[:, 0].tolist() == lowest and label.tolist() == [i % 2 for i in lowest]


def test_late_batches_are_refused(spark, tmp_path):
    store = token_totals.TokenTotals(spark, str(tmp_path))
    change = spark.createDataFrame([("a", "s", "en", "t", 4, "upsert")], "doc_id string, source string, lang string, tokenizer string, n_tokens bigint, op string")
    assert store.commit(2, change) and not store.commit(2, change)
    with pytest.raises(ValueError):
        store.commit(1, change)
    assert [tuple(r) for r in store.totals().collect()] == [("s", "en", "t", 1, 4)]
