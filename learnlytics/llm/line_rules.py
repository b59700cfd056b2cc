"""Quality rules: text measures, and lines that recur across the documents of a host.

Menus, notices and licence lines recur in many documents of one host. They are found by counting,
per host, the distinct documents that hold a normalised line. A document that consists of little
else is rejected. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.common import WHITE_SPACE, WORD, row_key, stored

#: A line in more than this many distinct documents of a host is boilerplate.
MAX_DOCUMENTS = 10
#: Smallest window hashes by which copies of a document are recognised.
SKETCH = 64
#: A document of which less than one part in so many is its own is a copy.
OWN_PART = 8
#: A document is depleted when less than this percentage of its words remains without such lines.
MIN_REMAINING = 30
MIN_WORDS = 10
MAX_REPEATED = 20  # percent of words
WINDOW = 5


def _with(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` refers to it."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column) -> Column:
    """Hashes of the windows of five words, in order; a shorter text is one window."""
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(words[i + k] for k in range(WINDOW))))
    return F.when(F.size(words) >= WINDOW, hashed).otherwise(F.array(F.xxhash64(words)))


def _repeated_words(windows: Column, distinct: Column) -> Column:
    """Words inside windows that occur twice or more in the list."""

    def places(windows: Column) -> Column:
        """Starts of the windows that are not unique, in order."""
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(
            ordered,
            lambda s: F.array_sort(
                F.transform(
                    F.filter(
                        s,
                        lambda x, k: ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )

    def covered(starts: Column) -> Column:
        begin = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            starts,
            begin,
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
            lambda a: a["n"],
        )

    return F.when(F.size(distinct) == F.size(windows), 0).otherwise(covered(places(windows)))


def text_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per row of `docs`: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, and what
    `boilerplate_words` needs: host, lines (hash and number of words of each) and sketch (the smallest
    window hashes). A text that is null or empty measures 0 everywhere."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def of_windows(windows: Column) -> Column:
        return _with(
            F.array_distinct(windows),
            lambda distinct: F.struct(
                _repeated_words(windows, distinct).cast("long").alias("n_repeat_words"),
                F.slice(F.sort_array(distinct), 1, SKETCH).alias("sketch"),
            ),
        )

    return docs.select(
        "doc_id",
        F.col(host).alias("host"),
        _with(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _with(_windows(w), of_windows).alias("windows"),
            ),
        ).alias("w"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        _with(
            lines,
            lambda x: F.struct(
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                F.transform(x, lambda line: F.struct(F.xxhash64(_normalised(line)).alias("line"), F.regexp_count(line, F.lit(WORD)).alias("words"))).alias("lines"),
            ),
        ).alias("x"),
    ).select("doc_id", "w.n_words", "w.word_chars", "n_symbols", "x.n_dup_lines", "w.windows.n_repeat_words", "host", "x.lines", "w.windows.sketch")


def boilerplate_words(measures: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """`doc_id, n_boilerplate`: words in lines that more than `max_documents` distinct documents of the
    host hold; only documents with such words are listed. `measures` is read several times.

    Lines are compared in lower case, with white space collapsed and digits made equal. Copies of a
    document, exact or near, are no sign of boilerplate and count as one. A null host is a host of
    its own.
    """
    content = F.xxhash64("host", "sketch").alias("content")
    lines = measures.select("doc_id", "host", content, F.explode("lines").alias("x"))
    lines = lines.select("doc_id", "content", F.xxhash64("host", "x.line").alias("line"), "x.words")
    held = lines.select("line", "content").distinct()
    often = held.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents).select("line")
    held = stored(held.join(often, "line"), "recurring-lines")
    contents = measures.groupBy(content).agg(F.first("host").alias("host"), F.first("sketch").alias("sketch"))
    originals = _originals(contents.join(held.select("content").distinct(), "content", "left_semi"))
    common = held.join(originals, "content").select("line", "original").distinct().groupBy("line").agg(F.count("*").alias("n"))
    common = common.where(F.col("n") > max_documents).select("line")
    return lines.join(common, "line").groupBy("doc_id").agg(F.sum("words").alias("n_boilerplate"))


def _originals(contents: DataFrame) -> DataFrame:
    """`content, original` from `content, host, sketch`: near copies in a host get the same original.

    What sets a text apart are the rarest windows of its sketch. In a near copy the very rarest come
    from its few changes, so one part in OWN_PART is passed over. The next one tells how many documents
    have the text in common, and the smallest hash among windows about as frequent stands for it. A
    document with more text of its own than that stands for itself, whatever else it shares.
    """
    marks = stored(contents.select("content", "host", F.explode("sketch").alias("x")).select("content", F.xxhash64("host", "x").alias("mark")), "marks")
    shared = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    rated = marks.join(shared, "mark", "left").select("content", F.struct(F.coalesce("n", F.lit(1)).alias("n"), "mark").alias("x"))
    rated = rated.groupBy("content").agg(F.sort_array(F.collect_list("x")).alias("marks"))
    typical = F.col("marks")[F.floor(F.size("marks") / OWN_PART).cast("int")]["n"]
    alike = F.filter("marks", lambda x: (2 * x["n"] >= typical) & (x["n"] <= 2 * typical))
    return rated.select("content", F.array_min(F.transform(alike, lambda x: x["mark"])).alias("original"))


def _normalised(line: Column) -> Column:
    return F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, WHITE_SPACE, " "), "[0-9]+", "0")))


def judge_documents(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS, min_remaining: int = MIN_REMAINING) -> DataFrame:
    """The measures of every document, `base_failed` (too few words, or too many in repeated
    windows), `n_boilerplate`, and `kept`: not failed, and not depleted without boilerplate lines.
    A doc_id that repeats pools the boilerplate of its rows."""
    measures = stored(text_measures(docs, host), "measures")
    found = measures.drop("host", "lines", "sketch").join(boilerplate_words(measures, max_documents), "doc_id", "left")
    found = found.withColumn("n_boilerplate", F.coalesce("n_boilerplate", F.lit(0).cast("long")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    depleted = 100 * (F.col("n_words") - F.col("n_boilerplate")) < min_remaining * F.col("n_words")
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep, with the columns of `docs`. Rows are known by their id,
    source and text together, so ids may be null or repeat."""
    judged = judge_documents(docs.select(row_key().alias("doc_id"), "source", "text"))
    rejected = judged.where("NOT kept").select("doc_id").distinct().alias("rejected")
    return docs.alias("row").join(rejected, row_key("row.") == F.col("rejected.doc_id"), "left_anti")
