"""Cleaning, fingerprint and tagging edge cases on small rows built here."""

import hashlib
import random

from pyspark.sql import functions as F
from hirescope.functions.text import clean_text, fingerprint
from hirescope.operators.postings import possible_duplicates, unique_postings


def _clean(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(clean_text(F.col("x"))).collect()]


def test_clean_text_rules(spark):
    got = _clean(spark, [
        None, "", "&lt;b&gt;x", "&amp;lt;", "<>", "&nbsp;", "a < b and c > d",
        "<p>Hi&nbsp;there</p>\t\n  ok", "x\u00a0\u00a0y", "a\x1cb", "  <b>Caf\u00e9</b>  ",
        "&quot;q&quot; &#39;s&#39;", "Tab\there"])
    assert got == ["", "", "<b>x", "<", "<>", "&nbsp;", "a d", "Hi&nbsp;there ok", "x y", "a b",
                   "Caf\u00e9", "\"q\" 's'", "Tab here"]


def test_every_white_space_character_collapses(spark):
    spaces = [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    codes = [c for c in range(1, 0x3100) if chr(c) not in "<>&"]
    got = _clean(spark, [f"a{chr(c)}{chr(c)}b" for c in codes])
    assert [c for c, text in zip(codes, got) if text == "a b"] == spaces
    assert all(text in ("a b", f"a{chr(c)}{chr(c)}b") for c, text in zip(codes, got))


def test_fingerprint_ignores_case_location_and_tail(spark):
    long_text = "word " * 100
    rows = [
        (1, "Data Engineer", "Acme", "gb", long_text + "tail one"),
        (2, "DATA ENGINEER", "acme", "GB", long_text + "tail two"),
        (3, "Data Engineer", "Acme", "us", long_text + "tail one"),
        (4, "Data Engineer", "Acme", None, "short"),
    ]
    df = spark.createDataFrame(rows, "id long, t string, c string, k string, d string")
    out = dict(df.select("id", fingerprint(clean_text("t"), clean_text("c"), "k", clean_text("d"))).collect())
    assert out[1] == out[2] != out[3]
    expected = hashlib.md5("data engineer|||acme|||none|||short".encode()).hexdigest()
    assert out[4] == expected


PATTERNS = [r"(?i)\b(?:typescript|ts)\b", r"(?i)c#|c-sharp", r"a|b", r"(?:x+y)?", r"(?i)go\s*lang", r"(?i:k)ey", r"ab{0,2}c",
            r"(?:ab){1,3}c", r"[Cc]at", r"(?!no)yes", r"(?iu)stra\x{DF}e", r"\Qa.b\E", r"(?i)caf\x{E9}s", r"(?x) c a t", r"\d+k"]


def test_only_possible_duplicates_are_cleaned(spark):
    # Made-up postings; ids 4 and 5 spell one fingerprint in two markets.
    rows = [(1, "GB ", "Dev", "Acme", "x"), (2, "in", "Dev", "Acme", "x"), (3, None, "Dev", None, None),
            (4, "in", "Dev", "Acme", "us|||x"), (5, "us", "Dev", "Acme|||in", "x")]
    df = spark.createDataFrame(rows, "id long, country string, title string, company string, description string")
    kept = possible_duplicates(df, ["gb", "us"])
    assert sorted(r["id"] for r in kept.collect()) == [1, 4, 5]
    in_markets = F.lower(F.trim("country")).isin("gb", "us")
    assert ([r["id"] for r in unique_postings(kept).where(in_markets).collect()]
            == [r["id"] for r in unique_postings(df).where(in_markets).collect()] == [1])
