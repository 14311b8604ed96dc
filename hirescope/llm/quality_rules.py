"""Quality rules: text statistics, and lines that a host repeats across documents.

Menus, notices and other boilerplate show as lines that many documents of one
host share. Lines are hashed in a normal form and counted per host; those in
more documents than the limit are taken out, and a document that is left with
too little of its own is rejected.

Copies of one document must not make its own lines look like boilerplate, so
near copies count once. They are recognised by the text outside the lines that
are being judged: the smallest hashes among its three-word runs, most of which
copies and light edits share. Documents with the same boilerplate and little
text of their own stay apart, as that little differs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import joinable, written
from hirescope.llm.text import SPACE, SPACED_WORD

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
SYMBOLS = "[#*$%&|<>]"
# Lines of fewer words recur by chance.
SEVERAL_WORDS = 4
# Run hashes that stand for a text.
SKETCH = 8


def row_key(docs: DataFrame, doc_id: str, text: str, source: str) -> Column:
    """64-bit hash that only equal rows share."""
    return F.xxhash64(docs[doc_id], docs[text], docs[source])


def smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH)


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One narrow row per document: its statistics and hashed lines, each with a sketch.

    ``n_repeat_words`` counts words covered by three-word runs that occur at
    least twice. Each run's hash carries its position in the low bits, so one
    sort of plain numbers brings equal runs together and keeps their places.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    filled = F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    read = docs.select(
        docs[doc_id].alias("doc_id"), docs[source].alias("host"), row_key(docs, doc_id, text, source).alias("key"),
        F.regexp_extract_all(whole, F.lit(SPACED_WORD), 0).alias("words"),
        F.length(F.regexp_replace(whole, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), F.sort_array(filled).alias("filled"))
    n = F.size("words")
    # The smallest power of two above the number of words leaves the low bits for positions.
    room = F.pow(F.lit(2.0), F.length(F.bin(n))).cast("long")
    runs = F.transform(F.slice("words", 1, F.greatest(n - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2)))
    placed = F.sort_array(F.transform("runs", lambda h, i: F.coalesce(
        h.bitwiseAND(-F.col("room")).bitwiseOR(i.cast("long")), F.lit(0).cast("long"))))
    same = lambda x, j: F.coalesce(x.bitwiseXOR(F.get("placed", j)).bitwiseAND(-F.col("room")) == 0, F.lit(False))
    repeated = F.sort_array(F.transform(F.filter("placed", lambda x, i: same(x, i - 1) | same(x, i + 1)),
                                        lambda x: x.bitwiseAND(F.col("room") - 1)))
    covered = F.aggregate(F.transform("repeated", lambda p, i: F.least(
        F.lit(3).cast("long"), F.coalesce(F.get("repeated", i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, x: total + x)
    # Equal lines stand together once sorted, so the distances between first ones tell how often each occurs.
    firsts = F.array_compact(F.transform("filled", lambda line, i: F.when(
        (i == 0) | (line != F.get("filled", i - 1)), i)))
    line_words = F.transform("firsts", lambda i: F.split(
        F.trim(F.regexp_replace(F.lower(F.get("filled", i)), SPACE, " ")), " "))
    lines = F.transform("line_words", lambda ws, k: F.struct(
        F.xxhash64(ws).alias("line"), F.size(ws).alias("words"),
        (F.coalesce(F.get("firsts", k + 1), F.size("filled")) - F.get("firsts", k)).alias("times"),
        smallest(F.transform(F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(1))), lambda w, i: F.xxhash64(
            w, F.get(ws, i + 1), F.get(ws, i + 2)))).alias("sketch")))
    return (read.withColumn("firsts", firsts).withColumn("n_words", n.cast("long")).withColumn("room", room).withColumn("runs", runs)
            .withColumn("line_words", line_words).withColumn("placed", placed).drop("runs", "words").withColumn("repeated", repeated).drop("placed")
            .select("doc_id", "host", "key", "n_words", "word_chars", "n_symbols",
                    (F.size("filled") - F.size("firsts")).cast("long").alias("n_dup_lines"),
                    covered.alias("n_repeat_words"), lines.alias("lines")))


def on_host_line(left: str, right: str) -> Column:
    """Join condition for lines of the same host; a missing host equals itself."""
    return (F.col(f"{left}.line") == F.col(f"{right}.line")) & F.col(f"{left}.host").eqNullSafe(F.col(f"{right}.host"))


def near_copies(held: DataFrame) -> DataFrame:
    """For each row the ``original`` that it shares most of its sketch with: the first such row, or itself.

    Text that only varies shared lines has no original of its own and gets -1.
    """
    runs = held.select("host", "row", F.explode("own").alias("run"))
    known = held.select("host", F.explode(F.flatten("shared.sketch")).alias("run")).distinct()
    first = (runs.unionByName(known.withColumn("row", F.lit(-1).cast("long"))).groupBy("host", "run")
             .agg(F.min("row").alias("first"), F.count("*").alias("times")).where("times > 1"))
    return (runs.alias("r").join(first.alias("f"), (F.col("r.run") == F.col("f.run"))
                                 & F.col("r.host").eqNullSafe(F.col("f.host")), "left")
            .groupBy("row").agg(F.mode(F.coalesce("first", "row"), True).alias("original")))


def judge_documents(docs: DataFrame, min_documents: int = 20, max_host_share: float = 0.01,
                    min_own_share: float = 0.3, **columns) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    A line is boilerplate when more than ``min_documents`` different documents
    of its host hold it. One of fewer than four words must also stand in more
    than the share ``max_host_share`` of the host's different texts, since such
    lines recur by chance. A document is depleted when less than ``min_own_share``
    of its words stand in other lines; a line that it repeats counts each time. Returns ``doc_id``, ``key``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``boilerplate_words``, ``base_failed`` (under 50 words,
    or over half of them in repeated three-word runs) and ``kept``. Null text
    has no words and fails; a missing host is a host of its own.
    """
    facts = written(text_statistics(docs, **columns).withColumn("row", F.monotonically_increasing_id()), "text-facts")
    content = F.xxhash64("lines.line").alias("content")
    lines = facts.select("row", "host", content, F.inline("lines"))
    hosts = facts.select("host", content).groupBy("host").agg(F.count_distinct("content").alias("host_texts"))
    often = (lines.groupBy("host", "line").agg(F.count_distinct("content").alias("texts"), F.min("words").alias("words"))
             .where(F.col("texts") > min_documents))
    repeated = written(often.alias("s").join(hosts.alias("h"), F.col("s.host").eqNullSafe(F.col("h.host")))
                       .where((F.col("words") >= SEVERAL_WORDS) | (F.col("texts") > F.col("host_texts") * max_host_share))
                       .select("s.host", "line"), "repeated-lines")
    is_shared = F.col("s.line").isNotNull()
    held = (lines.alias("l").join(joinable(repeated, 32).alias("s"), on_host_line("l", "s"), "left")
            .groupBy("row", "l.host", "content").agg(
                F.collect_list(F.when(is_shared, F.struct("l.line", "words", "times", "sketch"))).alias("shared"),
                smallest(F.flatten(F.collect_list(F.when(~is_shared, F.col("sketch"))))).alias("own"))
            .where(F.size("shared") > 0)
            .select("row", "host", "shared", F.when(F.size("own") > 0, F.col("own")).otherwise(F.array("content")).alias("own")))
    held = written(held, "shared-lines")
    placed = held.select("row", "host", F.inline("shared")).drop("sketch")
    frequent = written(placed.join(near_copies(held), "row").groupBy("host", "line")
                       .agg(F.count_distinct("original").alias("holders")).where(F.col("holders") > min_documents)
                       .select("host", "line"), "boilerplate")
    removed = (placed.alias("l").join(joinable(frequent, 24).alias("f"), on_host_line("l", "f"), "left_semi")
               .groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("boilerplate_words")))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words")))
    own_words = F.col("n_words") - F.col("boilerplate_words")
    return (facts.drop("lines", "host").join(removed, "row", "left").drop("row")
            .fillna(0, "boilerplate_words").withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (own_words >= min_own_share * F.col("n_words"))))


def without_rejected(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                     **limits) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    judged = judge_documents(docs, doc_id=doc_id, text=text, source=source, **limits)
    rejected = written(judged.where(~F.col("kept")).select(F.col("key").alias("rejected")).distinct(), "rejected")
    return docs.join(joinable(rejected, 16), row_key(docs, doc_id, text, source) == F.col("rejected"), "left_anti")
