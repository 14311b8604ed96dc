"""Corpus operators against brute force, round trips and planted cases, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import (decontaminate, html_text, language, learning, licenses, mixing, near_duplicates,
                           quality_classifier, quality_rules, token_counts, toxicity)
from hirescope.llm.components import connected_components
from hirescope.llm.text import ShingleHasher

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, words string"
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def prose(rng, n, vocabulary=300):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary, empty, null, repeated and very long texts, with columns whose names the operators use too."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "Two words", "a b c a b c a b c", "Same line\nSame line\n\nother"]
    texts += [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    long = prose(rng, 30_000, 5000)
    texts += [long, long + " more", texts[20], texts[20], texts[21].upper() + " tail"]
    texts += ["GNU General Public License, version 3 and the MIT license; mit  License",
              "Licensed under CC BY-NC 4.0 - cc by", "mit dem Apache-License"]
    table = [(i, t, "en", (None, "s1", "s2")[i % 3], 0, "x", "y") for i, t in enumerate(texts)]
    return table + [table[10], table[10], (None, "no id here", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_license_places_match_a_word_scan(docs, rows, empty):
    expected = []
    for doc_id, text, *_ in rows:
        words = PLAIN.findall(lowered(text))
        at = [(i, label) for phrase, label in licenses.BASE.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in at]
        expected.append((doc_id, len(words), len(at), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in at}))))
    found = licenses.detect_licenses(docs)
    got = [tuple(r)[:6] for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    labels = {r["doc_id"]: r["labels"] for r in found.collect()}
    assert "gpl-3.0" in labels[52] and "gpl," in labels[52] and "mit" in labels[52]
    assert "cc-by-nc-4.0" in labels[53]
    assert licenses.detect_licenses(empty).count() == 0


def samples_of(pattern, full):
    """A text that a rule matches: the shortest way through it, or one with all optional words and the last choices."""
    def through(items):
        text = ""
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                text += chr(value)
            elif name == "NOT_LITERAL":
                text += "x"
            elif name == "IN":
                text += "x" if str(value[0][0]) == "NEGATE" else chr(value[-1 if full else 0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])
            elif name == "BRANCH":
                text += through(value[1][-1 if full else 0])
            elif name == "SUBPATTERN":
                text += through(value[-1])
            else:
                low, high, inner = value
                text += through(inner) * (min(high, max(low, 1)) if full else low)
        return text
    return through(re._parser.parse(pattern))


def test_every_license_rule_finds_its_samples(spark):
    rules = licenses.rules()
    assert len(rules) == len(set(rules)) > 400
    samples = []
    for i, (label, pattern, confidence) in enumerate(rules):
        assert 0 < confidence <= 1
        for full in (False, True):
            text = samples_of(pattern, full)
            assert re.fullmatch(pattern, text) and len(text.split()) <= licenses.REACH
            # The first rule that matches gives the label; it may be a more exact one.
            first = next(own for own, p, _ in rules if re.match(f"(?:{p})(?= |$)", text) and text.split()[0] in licenses._openings(p))
            samples.append((label, first, "Zzz. " + ", ".join(text.title().split()) + "; zzz"))
    table = spark.createDataFrame(samples, "label string, first string, text string").repartition(8)
    found = licenses.detect_licenses(table, keep=("label", "first", "text")).collect()
    assert not [tuple(r)[:3] + (r["labels"],) for r in found if r["first"] not in r["labels"].split(",")]
    # A rule that always loses to an earlier one would be useless.
    assert {label for label, *_ in rules} == {first for _, first, _ in samples}


def test_license_notices_are_read_with_their_versions(spark):
    notices = [
        ("mit", "# SPDX-License-Identifier: MIT"), ("apache-2.0", "license = 'Apache-2.0'"),
        ("gpl-2.0", "SPDX-License-Identifier: GPL-2.0-only"), ("wtfpl", "Licensed under the WTFPL."),
        ("gpl-3.0", "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, "
                    "either version 3 of the License, or\n(at your option) any later version."),
        ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
        ("no-warranty", 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND'),
        ("classpath-exception", "GPL-2.0 WITH Classpath-exception-2.0"),
        ("", "The apache helicopter met no general in public; python 2.0 and ruby are languages, you must use software.")]
    found = licenses.detect_licenses(spark.createDataFrame(notices, "wanted string, text string"), keep=("wanted", "text")).collect()
    assert not [tuple(r)[:2] + (r["labels"],) for r in found if r["wanted"] not in r["labels"].split(",")]


def test_every_named_license_is_found_with_its_version(spark):
    samples = []
    for label, names, versions in licenses.NAMED:
        for name in names:
            plain = re.sub(r"\(\?:([^)]*)\)\??", r"\1", name.replace("[cs]", "s")).replace(" ?", " ")
            samples += [(label, plain)] + [(f"{label}-{v}", f"{plain} {form}{v}") for v in versions for form in ("", "v", "version ")]
    samples += [("gpl-3.0", "GPLv3"), ("gpl-2.0", "GPL2 or later"), ("lgpl-2.0", "LGPLv2"), ("lgpl-2.1", "LGPLv2.1+"),
                ("agpl-3.0", "AGPLv3"), ("gpl-3.0", "GNU GPLv3"), ("cc0-1.0", "CC0 1.0")]
    table = spark.createDataFrame([(e, f"Under {t}, license of all files") for e, t in samples], "expected string, text string")
    found = licenses.detect_licenses(table, keep=("expected", "text")).collect()
    assert not [(r["expected"], r["text"], r["labels"]) for r in found if r["expected"] not in r["labels"].split(",")]


def test_text_statistics_match_brute_force(docs, rows, empty):
    expected = []
    for doc_id, text, *_ in rows:
        words, text = SPACED.findall(text or ""), text or ""
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = {r: runs.count(r) for r in set(runs)} if len(runs) < 5000 else None
        if count is None:
            seen: dict = {}
            for r in runs:
                seen[r] = seen.get(r, 0) + 1
            count = seen
        repeated = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        expected.append((doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                         len(lines) - len(set(lines)), len(repeated)))
    judged = quality_rules.judge_documents(docs)
    got = [tuple(r) for r in judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                           "n_repeat_words").collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert quality_rules.judge_documents(empty).count() == 0


def test_boilerplate_depletes_only_documents_without_own_text(spark):
    rng = random.Random(5)
    menu = prose(rng, 70)
    own = [(i, menu + "\n" + prose(rng, 200), "h") for i in range(60)]
    hollow = [(100 + i, menu + f"\nonly{i} this{i}", "h") for i in range(30)]
    copies = [(200 + i, own[0][1].replace(menu, "x") + "\n" + prose(random.Random(1), 90), "h") for i in range(60)]
    table = spark.createDataFrame(own + hollow + copies, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality_rules.without_rejected(table).collect()}
    assert kept == {i for i, *_ in own + copies}


def test_boilerplate_counts_as_often_as_it_stands_in_a_document(spark):
    rng = random.Random(15)
    menu = prose(rng, 40, 5000)
    pages = [(i, f"{menu}\n{prose(rng, 20, 5000)}\n{menu.upper()}\n{menu}", "h") for i in range(40)]
    others = [(100 + i, menu + "\n" + prose(rng, 60, 5000), "h") for i in range(40)]
    judged = {r["doc_id"]: r for r in quality_rules.judge_documents(
        spark.createDataFrame(pages + others, "doc_id long, text string, source string"), min_own_share=0.3).collect()}
    assert {judged[i]["boilerplate_words"] for i, *_ in pages} == {120}
    assert not any(judged[i]["kept"] for i, *_ in pages) and all(judged[i]["kept"] for i, *_ in others)


def test_template_pages_count_apart_and_near_copies_once(spark):
    rng = random.Random(7)
    menu = "\n".join(prose(rng, 40, 5000) for _ in range(10))
    pages = [(i, menu + "\n" + prose(rng, 20, 5000), "templates") for i in range(150)]
    article = [prose(rng, 30, 5000).split() for _ in range(40)]
    copies = []
    for i in range(80):
        lines = [list(line) for line in article]
        for _ in range(3):
            rng.choice(lines)[rng.randrange(30)] = f"edit{rng.random()}"
        copies.append((1000 + i, "\n".join(map(" ".join, lines)), "articles"))
    table = spark.createDataFrame(pages + copies, "doc_id long, text string, source string")
    judged = {r["doc_id"]: r for r in quality_rules.judge_documents(table).collect()}
    assert {judged[i]["boilerplate_words"] for i, *_ in pages} == {400}
    assert {i for i, r in judged.items() if r["kept"]} == {i for i, *_ in copies}


def test_boilerplate_limit_does_not_grow_with_the_host(spark):
    rng = random.Random(9)
    menu = prose(rng, 100, 5000)
    pages = [(i, menu + f"\nonly{i} this{i}", "h") for i in range(30)]
    others = [(100 + i, prose(rng, 60, 5000) + ("\nRead more" if i < 30 else ""), "h") for i in range(3200)]
    table = spark.createDataFrame(pages + others, "doc_id long, text string, source string")
    judged = quality_rules.judge_documents(table)
    assert {r["doc_id"] for r in judged.where("not kept").collect()} == {i for i, *_ in pages}
    assert judged.where("boilerplate_words > 0 and doc_id >= 100").count() == 0


@pytest.mark.parametrize("rule", [near_duplicates.Similarity(4, 85), near_duplicates.Similarity()])
def test_near_duplicate_classes_match_brute_force(spark, docs, rows, empty, rule):
    rng = random.Random(11)
    table = [(r[0], r[1]) for r in rows if r[0] is not None]
    for family in range(6):
        base = prose(rng, 60 + 40 * family, 2000).split()
        for i in range(45 if family == 3 else 5):
            words = list(base)
            for _ in range(rng.randrange(0, 6)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            table.append((1000 + 100 * family + i, " ".join(words)))
    sets = []
    for _, text in table:
        w = lowered(text).split()
        sets.append({tuple(w[i:i + rule.width]) for i in range(max(1, len(w) - rule.width + 1))} if w else set())
    parent = {i: i for i, _ in table}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in combinations(list(zip([i for i, _ in table], sets, strict=True)), 2):
        if a and b and 100 * len(a & b) >= rule.percent * len(a | b):
            i, j = top(i), top(j)
            parent[max(i, j)] = min(i, j)
    expected = sorted((i, len(s), top(i)) for (i, _), s in zip(table, sets, strict=True))
    frame = spark.createDataFrame(table, "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame, rule, block=3000)  # small blocks split the large family
    assert sorted(tuple(r)[:3] for r in found.collect()) == expected
    assert near_duplicates.near_duplicates(empty, rule).count() == 0


def test_one_document_of_each_class_stays(docs):
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 3, 10, 20, 47} <= set(ids) and not {48, 49, 50} & set(ids)


def test_components_of_a_long_path(spark):
    path = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = connected_components(path.unionByName(spark.createDataFrame([(900, 901)], "a long, b long")))
    assert {r["component"] for r in found.collect()} == {0, 900} and found.count() == 202


def test_index_finds_every_window_and_removal_leaves_none(spark, docs):
    rng = random.Random(2)
    items = [(i, prose(rng, n, 60)) for i, n in enumerate([3, 10, 25, 40])] + [(None, "no id here"), (9, None), (9, "")]
    texts = [prose(rng, 50, 60) + " " + items[i % 4][1].upper() + "! " + prose(rng, i, 60) for i in range(30)]
    texts += [None, "", items[2][1] + " " + items[2][1]]
    phrases = decontaminate.TestPhrases(iter(items), shard_words=200)
    for text, (n, spans, own) in zip(texts, phrases.find(texts), strict=True):
        words, hit, seen = PLAIN.findall(lowered(text)), set(), set()
        for item, passage in items:
            w = PLAIN.findall(lowered(passage))
            for part in [w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                for at in range(len(words) - len(part) + 1):
                    if words[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        seen |= {item} - {None}
        assert (n, {i for a, b in spans for i in range(a, b)}, own) == (len(words), hit, sorted(seen))
    assert all(not spans for _, spans, _ in phrases.find(phrases.cleaned(texts)))
    tests = spark.createDataFrame(items, "item_id long, text string")
    cleaned = decontaminate.decontaminated(docs, tests)
    assert cleaned.columns == docs.columns
    assert decontaminate.contamination(cleaned, tests).where("n_words > 29000").count() == 2
    assert decontaminate.contamination(docs, tests.limit(0)).where("size(spans) > 0").count() == 0
    assert decontaminate.contamination(docs.limit(0), tests).count() == 0
    # Searched in several blocks, the items give the same spans, also where passages of different blocks overlap.
    searched = spark.createDataFrame([(i % 20, t) for i, t in enumerate(texts)], "row long, text string")
    answers = [sorted((r["row"], r["n_words"], str(r["spans"]), sorted(r["items"])) for r in decontaminate.contamination(
        searched, tests, keep=("row",), block_chars=size).collect()) for size in (1 << 20, 100)]
    assert answers[0] == answers[1] and decontaminate.phrase_blocks(tests, block_chars=100)[0] > 2
    left = decontaminate.decontaminated(searched, tests, block_chars=100)
    assert decontaminate.contamination(left, tests, keep=()).where("size(spans) > 0").count() == 0


def test_mix_meets_targets_and_repeats_itself(docs, rows, empty):
    planned = mixing.schedule(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "passes.taken")
    got = planned.collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for _, text, _, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len(SPACED.findall(text or ""))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (5, 2, 1), strict=False))
    free, left, target = set(sizes), sum(sizes.values()), {}
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if 3 * sizes[s] < level * weights[s]}
        target |= {s: 3 * sizes[s] for s in full} if full else {s: level * weights[s] for s in free}
        left -= sum(3 * sizes[s] for s in full)
        free = free - full if full else set()
    for source, size in sizes.items():
        own = [r for r in got if r["source"] == source]
        assert own[0]["source_size"] == size and own[0]["target"] == pytest.approx(target[source])
        assert abs(sum(sum(r["taken"]) for r in own) - target[source]) <= 1
        assert all(sum(r["taken"]) <= 3 * r["size"] for r in own)
    assert sorted(map(str, got)) == sorted(map(str, planned.collect()))
    narrow = mixing.schedule(docs, columns=["doc_id"])
    assert narrow.select("row.*").columns == ["doc_id"]
    assert (sorted(str((r["row"]["doc_id"], r["size"], r["target"])) for r in narrow.collect())
            == sorted(str((r["doc_id"], r["size"], r["target"])) for r in got))
    assert mixing.mixed(empty).count() == 0
    finish = [r["mix"]["finish"] for r in mixing.mixed(docs).collect()]
    assert finish == sorted(finish)


@pytest.mark.parametrize("inner, expected", [
    ("<article><h1>Title</h1><p>One,  two &amp; three<p>Four <b>five</b></article>", "Title One, two & three Four five"),
    ("<div class='content'><p>First long paragraph, with commas, and words.</p><p>Second</p></div>"
     "<div class='sidebar'><p>Buy, buy, buy, buy, now</p></div>", "First long paragraph, with commas, and words. Second"),
    ("<article><p>Body</p><form>Mail</form><section id='comments'><p>Nice, very nice, so nice</p></section></article>", "Body"),
    ("<h1>Title</h1><div><section><p>" + "</p><p>".join(["A long paragraph, with commas, and many words. " * 9 + "End"] * 3)
     + "</p></section><section><h4>Closing</h4><p>Short end, see <a href=x>it</a></p></section>"
     "<div><p><a href=x>One</a></p><p><a href=y>Two</a></p></div></div>",
     "Title " + ("A long paragraph, with commas, and many words. " * 9 + "End ") * 3 + "Closing Short end, see it"),
    ("<header><h1>Site</h1></header><main><p>Text<script>var a='</p>'</script></main><footer>End</footer>", "Text"),
    ("", ""),
])
def test_main_text(inner, expected):
    page = f"<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav>{inner}</body></html>"
    assert html_text.main_text(page) == expected
    assert html_text.main_text(None) == html_text.main_text("") == ""


PROSE = "<p>" + "</p><p>".join(["A long paragraph, with commas, and many words. " * 4 + "End"] * 3) + "</p>"
PROSE_TEXT = " ".join(["A long paragraph, with commas, and many words. " * 4 + "End"] * 3)


@pytest.mark.parametrize("name", ["layout has-sidebar", "no-sidebar", "sticky-nav", "comments-open", "content"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_named_after_surroundings_keep_the_article(name, tag):
    page = (f"<body><div class='{name}'><div class='menu'><p>Home, news, more</p></div><{tag}>{PROSE}</{tag}>"
            "<div class='sidebar'><p>Buy now</p></div><div id='comments'><p>Nice</p></div></div></body>")
    assert html_text.main_text(page) == PROSE_TEXT


def test_pages_of_a_table(spark):
    """Null, empty and broken pages, deep nesting and repeated rows, made up for the test."""
    deep = "<div>" * 8000 + "<p>Deep, but there</p>" + "</b>" * 8000
    pages = [(1, None), (2, ""), (3, " "), (4, "<p>One</p>"), (4, "<p>One</p>"), (5, deep), (6, "<div class=x><p>Open <b>end"), (7, "<nav>a</nav>")]
    df = spark.createDataFrame(pages, "page_id long, text string")
    got = df.select("page_id", html_text.extracted(F.col("text")).alias("found")).collect()
    assert sorted(tuple(r) for r in got) == [
        (1, ""), (2, ""), (3, ""), (4, "One"), (4, "One"), (5, "Deep, but there"), (6, "Open end"), (7, "")]
    assert df.where("page_id > 9").select(html_text.extracted(F.col("text"))).collect() == []
    start = time.process_time()
    html_text.main_text(deep)
    assert time.process_time() - start < 1


def test_tokens_of_very_long_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        counter = token_counts.TokenCounter(f.read())
    for space in (" " * 20_000, " \n\n\t" * 5000, "\n" * 10_001):
        for text in (space, "a" + space, space + "b c", f"a{space}b{space}. x", space + "\u00e9"):
            assert counter.encode(text).tolist() == counter.encoding.encode_ordinary(text)
    assert counter.count("a" + " " * 2_000_000 + "b").sum() == len(counter.encode("a" + " " * 9_999 + "b")) + 1_990_001


def test_tokens_add_up_and_crossing_tokens_follow_the_rule(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        counter = token_counts.TokenCounter(f.read())
    for text in ("a line\n\nand Ünïcode \U0001F600\n", "no end", "\n", "x\n  y"):
        tokens = counter.encoding.encode_ordinary(text)
        assert counter.encoding.decode(tokens) == text and counter.lengths[tokens].sum() == len(text.encode())
        assert counter.count(text).sum() == len(tokens)
    # Tokens of 2, 4 and 2 bytes; the second has three of its bytes behind the boundary, or two, or one.
    for bound, expected in ((3, [1, 2]), (4, [2, 1]), (5, [2, 1])):
        assert token_counts.section_tokens(np.array([2, 4, 2]), np.array([bound, 8])).tolist() == expected
    found = docs.select(token_counts.tokens_by_section(F.col("text"), path).alias("f")).select("f.*").collect()
    assert all(r["n_tokens"] == sum(r["sections"]) for r in found)


def all_maximal_segments(values, first, past):
    """The best part of a run, the shortest and earliest of equals, then the same on either side."""
    sums = [(sum(values[a:b]), a - b, -a, b) for a in range(first, past) for b in range(a + 1, past + 1)]
    if not sums or max(sums)[0] <= 1e-9:
        return []
    best = max(s for s, *_ in sums)
    _, _, a, b = max((0, n, a, b) for s, n, a, b in sums if s > best - 1e-9)
    return all_maximal_segments(values, first, -a) + [(-a, b)] + all_maximal_segments(values, b, past)


def test_segments_equal_brute_force_and_take_linear_time():
    rng = random.Random(12)
    for _ in range(150):
        n = rng.randrange(1, 25)
        gains = {i: rng.choice([0.2, 0.31, 0.47, 1.03]) for i in range(n) if rng.random() < 0.4}
        values = [gains.get(i, -toxicity.STEP) for i in range(n)]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(gains)] == all_maximal_segments(values, 0, n)
    start = time.process_time()
    for gap in (1, 7, 30):
        toxicity.maximal_segments({i * gap: 0.1 + i % 13 / 9 for i in range(20_000)})
        toxicity.maximal_segments({i * gap: 0.01 for i in range(20_000)})
    assert time.process_time() - start < 3


def test_segments_are_maximal():
    found = toxicity.maximal_segments({0: 2.0, 3: 1.0, 60: 1.0, 61: 1.0, 200: 0.1})
    assert [(a, b) for a, b, _ in found] == [(0, 4), (60, 62), (200, 201)]
    assert found[0][2] == pytest.approx(3 - 2 * toxicity.STEP)


@pytest.mark.parametrize("label, folds, fold, score", [("toxic", 5, 0, toxicity), ("quality", 3, 1, quality_classifier)])
def test_classifiers_hold_on_unseen_labels(spark, sf01, docs, empty, label, folds, fold, score):
    table, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held = learning.held_out("doc_id", folds, fold)
    if label == "toxic":
        model = toxicity.train_toxicity(table, labels, held)
        use = lambda text: toxicity.toxicity(model, text)["score"]
        untrained = toxicity.toxicity(toxicity.train_toxicity(empty, labels, held), F.col("text"))["score"]
    else:
        model = quality_classifier.train_quality(table, labels, held)
        use = lambda text: quality_classifier.quality_score(model, text)
        untrained = quality_classifier.quality_score(quality_classifier.train_quality(empty, labels, held), F.col("text"))
    judged = table.join(labels, "doc_id").where(held).select(label, (use(F.col("text")) >= 0.5).cast("int").alias("p"))
    counts = {(r[label], r["p"]): r["count"] for r in judged.groupBy(label, "p").count().collect()}
    for side in (0, 1):
        assert counts[side, side] / (counts[side, side] + counts.get((side, 1 - side), 0)) > 0.84
    assert docs.select(use(F.col("text")).alias("s")).where("s between 0 and 1").count() == docs.count()
    assert docs.select(untrained.alias("s")).distinct().count() == 1


def test_classifiers_learn_from_few_labels(spark):
    rng = random.Random(13)
    # Made up for the test: rude words mark toxic text, repeated ones poor text.
    rude = ["idiot", "trash", "moron", "scum"]
    texts = [prose(rng, 80, 3000) for _ in range(60)]
    toxic = [" ".join([prose(rng, 40, 3000), *rude, prose(rng, 40, 3000)]) for _ in range(15)]
    poor = [" ".join(["buy", "now", "cheap"] * rng.randrange(20, 40)) + f" {i}" for i in range(30)]
    schema = "doc_id long, text string, toxic int, quality int"
    table = [(i, t, 0, 1 if i < 15 else None) for i, t in enumerate(texts)]
    table += [(100 + i, t, 1, None) for i, t in enumerate(toxic)] + [(200 + i, t, None, 0) for i, t in enumerate(poor)]
    rows = spark.createDataFrame(table, schema)
    model = toxicity.train_toxicity(rows, rows, F.lit(False))
    assert (model.scores(toxic) >= 0.5).all() and (model.scores(texts) < 0.5).all()
    model = quality_classifier.train_quality(rows, rows, F.lit(False))
    assert (model.scores(texts) >= 0.5).all() and (model.scores(poor) < 0.5).all()
    one_of_each = rows.where("doc_id in (0, 200)")
    model = quality_classifier.train_quality(one_of_each, one_of_each, F.lit(False))
    assert model.scores(texts[:1])[0] > model.scores(poor[:1])[0]
    only_poor = rows.where("quality = 0")
    assert set(quality_classifier.train_quality(only_poor, only_poor, F.lit(False)).scores(texts)) == {0.5}


def test_languages_hold_on_unseen_texts(spark, sf01, docs, empty):
    table = spark.read.parquet(f"{sf01}/documents.parquet")
    held = learning.held_out("doc_id", 4, 2)
    model = language.train_language(table, held)
    right = table.where(held).select((language.language_of(model, F.col("text"))["lang_pred"] == F.col("lang")).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] > 0.98
    assert [model.identify(t)[0] for t in (None, "", "12 *** !")] == ["und"] * 3
    assert language.train_language(empty, held).identify("text")[0] == "und"
    code = language.codewords(40)
    assert min((a != b).sum() for a, b in combinations(code, 2)) >= 10


def test_item_digest_of_no_items_is_that_of_an_empty_text(spark, sf001):
    from hirescope.llm import queries
    clean = queries.benchmark_contamination(spark, sf001).where("not contaminated").select("items_sha256").distinct().collect()
    assert [r[0] for r in clean] == [hashlib.sha256(b"").hexdigest()]


def test_shingles_beyond_the_ranked_ones_still_count_as_common(spark):
    # Made-up phrases, each in eight texts that differ otherwise.
    phrases = [" ".join(f"p{i}w{j}" for j in range(4)) for i in range(40)]
    texts = [" ".join([*phrases, *(f"own{k}w{j}" for j in range(30))]) for k in range(8)]
    rule = near_duplicates.Similarity(width=4, percent=85)
    common = near_duplicates.common_shingles(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), rule, ranked=5)
    hasher = ShingleHasher(4)
    assert common.order()(np.concatenate([hasher.distinct(p) for p in phrases])).all()
    assert common.order()(hasher.distinct(" ".join(f"own1w{j}" for j in range(30)))).mean() < 0.5


def test_shingles_count_as_common_when_their_texts_lie_far_apart(spark):
    # Made-up phrases, each in sixty texts that differ otherwise; every text is a chunk of its own.
    phrases = [" ".join(f"p{i}w{j}" for j in range(4)) for i in range(40)]
    texts = [" ".join([*phrases, *(f"own{k}w{j}" for j in range(30))]) for k in range(60)]
    rule = near_duplicates.Similarity(width=4, percent=85)
    common = near_duplicates.common_shingles(spark.createDataFrame([(t,) for t in texts], "text string"), rule, chunk=100)
    hasher = ShingleHasher(4)
    assert common.order()(np.concatenate([hasher.distinct(p) for p in phrases])).mean() > 0.9
    assert not common.order()(hasher.distinct(" ".join(f"own1w{j}" for j in range(30)))).any()
