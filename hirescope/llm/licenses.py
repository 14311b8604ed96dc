"""License detection with ordered signature rules.

A document that holds one of a few key phrases is read word by word; where a
word can open a license name, the rules for that word are tried in order and
the first that matches gives the label. More exact rules stand first. A
detection that lies inside an earlier, longer one is dropped, so "GNU GPL
version 3" does not also report an unversioned license.

Rules are regular expressions over lower-case words joined by single blanks.
Those for licenses with versions come from a table of names; passages of
license texts, exceptions, other names and notices are written out in
``license_texts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.license_texts import EXCEPTIONS, NOTICES, PASSAGES, TITLES
from hirescope.llm.text import LOWER, NOT_PLAIN, UPPER

# Phrases whose every place is counted, and their labels.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Texts without any of these hold no license that a rule knows.
KEYWORDS = ("licen", "gpl", "cc by", "cc0", "creative commons", "public domain", "copyright", "bsd", "permission",
            "redistributi", "rights reserved", "warrant", "liable for", "wtfpl", " exception", "apache ", "mpl ", "epl ", "cddl ",
            "eupl ", "prohibited", "consent", "confidential", "use only", "merchantability", "endorse or promote", "use of this software",
            "substitute goods", "source versions", "original software", "product documentation", "grants to you",
            "computer network", "invariant sections", "with or without modification", "font name", "font software",
            "other modules", "perl itself", "openssl project", "php software", "jpeg group", "not evil", "beer in return",
            "charityware", "copyleft", "neighboring rights", "noncommercial", "sharealike", "commons clause", "syscall note",
            "open source agreement", "unicode terms", "in advertising", "to the software to the")

# Label, names as regular expressions (full names first), versions.
NAMED = (
    ("agpl", ("gnu affero general public licen[cs]e", "affero general public licen[cs]e", "gnu agpl", "agpl"),
     ("1.0", "3.0")),
    ("lgpl", ("gnu lesser general public licen[cs]e", "gnu library general public licen[cs]e",
              "lesser general public licen[cs]e", "gnu lgpl", "lgpl"), ("2.0", "2.1", "3.0")),
    ("gpl", ("gnu general public licen[cs]e", "general public licen[cs]e", "gnu gpl", "gpl"), ("1.0", "2.0", "3.0")),
    ("gfdl", ("gnu free documentation licen[cs]e", "free documentation licen[cs]e"), ("1.1", "1.2", "1.3")),
    ("apache", ("apache software licen[cs]e", "apache licen[cs]e", "licensed under apache"), ("1.0", "1.1", "2.0")),
    ("mpl", ("mozilla public licen[cs]e", "mpl licen[cs]e"), ("1.0", "1.1", "2.0")),
    ("epl", ("eclipse public licen[cs]e", "epl licen[cs]e"), ("1.0", "2.0")),
    ("cddl", ("common development and distribution licen[cs]e", "cddl licen[cs]e"), ("1.0", "1.1")),
    ("cpl", ("common public licen[cs]e",), ("0.5", "1.0")),
    ("eupl", ("european union public licen[cs]e", "eupl licen[cs]e"), ("1.0", "1.1", "1.2")),
    ("artistic", ("artistic licen[cs]e", "perl artistic licen[cs]e"), ("1.0", "2.0")),
    ("osl", ("open software licen[cs]e",), ("1.0", "2.0", "2.1", "3.0")),
    ("afl", ("academic free licen[cs]e",), ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("bsl", ("boost software licen[cs]e",), ("1.0",)),
    ("ofl", ("sil open font licen[cs]e", "open font licen[cs]e"), ("1.0", "1.1")),
    ("odbl", ("open database licen[cs]e", "open data commons open database licen[cs]e"), ("1.0",)),
    ("cc-by-nc-nd", ("cc by nc nd", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
     ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", ("cc by nc sa", "creative commons attribution non ?commercial share ?alike"),
     ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", ("cc by nc", "creative commons attribution non ?commercial"), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", ("cc by nd", "creative commons attribution no ?deriv(?:ative)?s"),
     ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", ("cc by sa", "creative commons attribution share ?alike"), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by", ("cc by", "creative commons attribution"), ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc0", ("cc0", "creative commons zero"), ("1.0",)),
    ("mit", ("mit licen[cs]e", "licensed under mit", "expat licen[cs]e"), ()),
    ("bsd-2-clause", ("bsd 2 clause(?: licen[cs]e)?", "simplified bsd licen[cs]e", "freebsd licen[cs]e"), ()),
    ("bsd-3-clause", ("bsd 3 clause(?: licen[cs]e)?", "new bsd licen[cs]e", "modified bsd licen[cs]e"), ()),
    ("bsd", ("bsd licen[cs]e", "bsd style licen[cs]e"), ()),
    ("isc", ("isc licen[cs]e",), ()),
    ("zlib", ("zlib licen[cs]e", "zlib libpng licen[cs]e"), ()),
    ("python", ("python software foundation licen[cs]e", "psf licen[cs]e"), ("2.0",)),
    ("unlicense", ("the unlicense",), ()),
)

# Identifiers that stand for a license with nothing but a version behind them.
IDENTIFIERS = ("apache", "mpl", "epl", "cddl", "eupl")

# The longest rule, in words; a detection can only lie inside one that begins this close before it.
REACH = 32

LATER = ("(?: or later| only| or any later version| or newer"
         "| of the licen[cs]e(?: or at your option any later version| only)?)?")
PUBLISHER = "(?:as published by the free software foundation )?(?:either )?"


def _versioned(name: str, version: str) -> str:
    major, minor = version.split(".")
    number = major + ("(?: 0)?" if minor == "0" else f" {minor}")
    return f"{name} (?:licen[cs]e )?{PUBLISHER if 'general public' in name else ''}(?:version |ver |v )?v?{number}{LATER}"


def _joined(name: str, version: str) -> list[str]:
    """Patterns for a short name and its version in one word, as in "GPLv3" and "LGPL2.1"."""
    major, minor = version.split(".")
    return [f"{name}{v}{major}" + ("(?: 0)?" if minor == "0" else f" {minor}") + LATER for v in ("v", "")]


def _by_number(versions: tuple[str, ...]) -> list[str]:
    """"2.1" stands before "2.0", whose last digit may be missing."""
    return sorted(versions, key=lambda v: v.endswith(".0"))


def rules() -> list[tuple[str, str, float]]:
    """All rules as (label, pattern, confidence), in order of priority."""
    # Tags for machines, as in "SPDX-License-Identifier: Apache-2.0".
    tag = "spdx licen[cs]e identifier "
    tagged = [(f"{label}-{v}", tag + _versioned(label.replace("-", " "), v), 1.0)
              for label, _, versions in NAMED for v in _by_number(versions)]
    tagged += [(label, tag + label.replace("-", " "), 1.0) for label, _, versions in NAMED if not versions]
    with_version = [(f"{label}-{v}", pattern, 0.95)
                    for label, names, versions in NAMED for name in names for v in _by_number(versions)
                    for pattern in [_versioned(name, v), *(_joined(name, v) if name.endswith("gpl") and " " not in name else [])]]
    bare = [(f"{label}-{v}", _versioned(label, v), 0.7)
            for label, _, versions in NAMED if label in IDENTIFIERS for v in _by_number(versions)]
    by_name = [(label, name, 0.8 if "licen" in name or "attribution" in name else 0.7)
               for label, names, _ in NAMED for name in names]
    return [*PASSAGES, *EXCEPTIONS, *tagged, ("other", tag + "[^ ]+", 0.8), *with_version, *bare, *TITLES, *by_name, *NOTICES]


def _openings(pattern: str) -> list[str]:
    """The literal first words a pattern can match."""
    choices = pattern[3:pattern.index(")")].split("|") if pattern.startswith("(?:") else [pattern]
    return sorted({choice.split(" ")[0].split("(?:")[0] for choice in choices})


def rules_by_word() -> Column:
    """A constant map from first word to its rules in order."""
    by_word: dict[str, list] = {}
    for label, pattern, confidence in rules():
        for word in _openings(pattern):
            by_word.setdefault(word, []).append(F.struct(
                F.lit(label).alias("label"), F.lit(f"^(?:{pattern})(?= |$)").alias("pattern"),
                F.lit(confidence).alias("confidence")))
    return F.create_map(*[x for word, own in by_word.items() for x in (F.lit(word), F.array(*own))])


def detect_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """License places and labels of every row's whole text.

    Returns the columns ``keep``, ``n_words``, the places of base phrases
    (``n_base``, ``first_word``, ``last_word``, ``base_labels``), ``labels``
    (base and detected, distinct, sorted, comma-joined), ``score`` (confidence
    of the surest detection; 0 without any) and ``detections``: label,
    confidence, first word and the word after the last. Null and empty texts
    have no words and no detections. Rows stay apart even if they repeat.
    """
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    spaced = F.rtrim(F.regexp_replace(F.concat(F.lit(" "), lowered), NOT_PLAIN, " "))
    taken = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)]
    own = [f"kept_{i}" for i in range(len(keep))]
    gate = F.lit(False)
    for key in KEYWORDS:
        gate = gate | F.contains("spaced", F.lit(key))
    first_words = sorted({w for _, pattern, _ in rules() for w in _openings(pattern)})
    read = (docs.select(*taken, spaced.alias("spaced"))
            .select(*own, F.regexp_count("spaced", F.lit(" ")).cast("long").alias("n_words"),
                    F.when(gate, F.split(F.ltrim("spaced"), " ")).otherwise(F.array().cast("array<string>"))
                    .alias("words")))
    openings = F.filter(F.transform("words", lambda w, i: F.when(w.isin(first_words), i)), lambda i: i.isNotNull())
    heads = F.transform("places", lambda i: F.struct(
        i.cast("long").alias("start"), F.get("words", i).alias("word"),
        F.array_join(F.slice("words", i + 1, REACH), " ").alias("head")))
    in_turn = F.transform("heads", lambda h: F.struct(
        h["start"].alias("start"), h["head"].alias("head"),
        F.get(F.filter(F.try_element_at(rules_by_word(), h["word"]), lambda r: F.rlike(h["head"], r["pattern"])),
              F.lit(0)).alias("rule")))
    spans = F.transform(F.filter("matched", lambda m: m["rule"].isNotNull()), lambda m: F.struct(
        m["rule"]["label"].alias("label"), m["rule"]["confidence"].alias("confidence"), m["start"].alias("start"),
        (m["start"] + 1 + F.regexp_count(F.regexp_substr(m["head"], m["rule"]["pattern"]), F.lit(" ")))
        .alias("end")))
    outermost = F.filter("spans", lambda s, i: ~F.exists(
        F.slice("spans", F.greatest(i - REACH, F.lit(0)) + 1, F.least(i, F.lit(REACH))), lambda e: e["end"] >= s["end"]))
    phrase = "^(?:" + "|".join(BASE) + ")(?= |$)"
    base = F.transform(F.filter("heads", lambda h: h["head"].rlike(phrase)), lambda h: F.struct(
        h["start"].alias("start"), F.regexp_extract(h["head"], phrase, 0).alias("phrase")))
    name = F.create_map(*[F.lit(x) for pair in BASE.items() for x in pair])
    base_labels = F.array_sort(F.array_distinct(F.transform("base", lambda b: name[b["phrase"]])))
    found = (read.withColumn("places", openings).withColumn("heads", heads).drop("places")
             .withColumn("matched", in_turn).withColumn("base", base).drop("heads", "words")
             .withColumn("spans", spans).drop("matched").withColumn("detections", outermost).drop("spans"))
    return found.select(
        *[F.col(o).alias(c) for o, c in zip(own, keep)], "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base")["start"].alias("first_word"), F.array_max("base")["start"].alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.col("detections.label"))), ",").alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.when(F.size("base") > 0, F.lit(0.7)), F.lit(0.0))
        .alias("score"),
        "detections")
