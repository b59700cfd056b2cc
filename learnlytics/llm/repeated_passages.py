"""Passages that stand more than once in a corpus, found with suffix trees of bounded size.

A word is removed if it lies in a window of 35 words that also begins anywhere else. The suffixes of
all texts, cut after 35 words, form a tree; its internal nodes at that depth are the repeated
windows, and neighbouring ones add up to the longest repeats. One tree of a corpus would fit nowhere,
so it is built in parts:

1. Suffixes are divided by a prefix of variable length, from 8 to 35 words: up to the end of the run
   of eight words with the lowest hash. Equal windows have equal prefixes. Suffixes that begin next to
   each other mostly share the end of their prefixes, so they travel together as one stretch of text.
2. A prefix whose end no other place has leads to no repeat and is left out.
3. Each task sorts the suffixes of some groups at a time. Suffixes below one node are then neighbours.
4. A group too large for memory is divided evenly. A window found twice in one part is settled there.
   For the others the prefix grows to all 35 words: one row per window and part meets its like.

Texts with equal bytes are compared once. Words and runs of words are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from learnlytics.llm.common import map_rows, stored

WINDOW, RUN = 35, 8
#: Stretches whose suffixes one tree holds; each has about 15 suffixes of 280 bytes.
GROUP = 8192
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def stretches(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Divide the windows of a text by the end of their prefix: the hash of each end, and the first
    window of each division. There is one more start, after the last window."""
    if len(hashes) < WINDOW:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    runs, step = hashes, 1
    while step < RUN:
        runs = (runs[:-step] ^ runs[:-step] >> np.uint64(29)) * MULTIPLIER + runs[step:]
        step *= 2
    runs = (runs ^ runs >> np.uint64(32)) * MULTIPLIER
    lowest = np.lib.stride_tricks.sliding_window_view(runs, WINDOW - RUN + 1).argmin(1)
    lowest += np.arange(len(lowest))
    starts = np.flatnonzero(np.diff(lowest, prepend=-1))
    return runs[lowest[starts]], np.append(starts, len(lowest))


def _text_key() -> F.Column:
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text once; copies already meet before they are sent."""
    return docs.select(_text_key().alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).groupBy("key").agg(F.min("text").alias("text"))


def _prefix_ends(docs: DataFrame) -> DataFrame:
    """`doc_id, key, n_words, words_sha256, ends` for each row: the digest of its words joined by
    spaces, and the ends of its windows' prefixes."""

    def rows(doc_ids: list, keys: list, texts: list) -> Iterator[tuple]:
        for doc_id, key, text in zip(doc_ids, keys, texts, strict=True):
            words = (text or b"").split()
            yield doc_id, key, len(words), b" ".join(words), stretches(word_hashes(words))[0].view(np.int64)

    found = map_rows(
        docs.select("doc_id", _text_key().alias("key"), F.col("text").cast("binary")),
        rows,
        "doc_id bigint, key binary, n_words bigint, words binary, ends array<bigint>",
    )
    return found.withColumn("words_sha256", F.sha2("words", 256)).drop("words")


def _candidates(ends: DataFrame) -> DataFrame:
    """`key, picks`: the divisions of each text whose prefix end occurs elsewhere, with the number of
    parts that its group is divided into."""
    places = ends.dropDuplicates(["key"]).select("key", F.posexplode("ends").alias("place", "end"))
    shared = places.groupBy("end").count().where("count > 1").select("end", F.ceil(F.col("count") / GROUP).cast("int").alias("parts"))
    return places.join(shared, "end").groupBy("key").agg(F.collect_list(F.struct("place", "parts")).alias("picks"))


def _cut(texts: DataFrame) -> DataFrame:
    """`end, part, parts, key, start, words` for the picked divisions of `texts` (key, text, picks): the
    hashed words from the first window's start to the last one's end."""

    def rows(keys: list, data: list, picks: list) -> Iterator[tuple]:
        for key, text, picked in zip(keys, data, picks, strict=True):
            hashes = word_hashes(text.split())
            ends, starts = stretches(hashes)
            for pick in picked:
                place, parts = pick["place"], pick["parts"]
                start, stop = int(starts[place]), int(starts[place + 1]) + WINDOW - 1
                part = xxh3_64_intdigest(key, start) % parts
                yield ends[place].astype(np.int64), part, parts, key, start, hashes[start:stop].tobytes()

    return map_rows(texts.select("key", "text", "picks"), rows, "end bigint, part int, parts int, key binary, start int, words binary", size=64)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by group as tables of at least GROUP rows that cut no group."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.num_rows >= GROUP:
            end, part = (held[name].to_numpy() for name in ("end", "part"))
            changes = np.flatnonzero((end[1:] != end[:-1]) | (part[1:] != part[:-1]))
            if len(changes):
                yield held.slice(0, changes[-1] + 1)
                held = held.slice(changes[-1] + 1)
    if held is not None and held.num_rows:
        yield held


REPEATS = pa.schema([("key", pa.binary()), ("start", pa.int32()), ("stop", pa.int32()), ("window", pa.binary())])


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the suffixes of each group: rows `key, start, stop` of windows, without `window`.
    Of a group in parts also each window's digest: with its place if it is still alone, else without."""
    for group in _whole_groups(batches):
        words = group["words"].to_pylist()
        flat, sizes = np.frombuffer(b"".join(words), np.uint64), np.array([len(w) // 8 for w in words])
        counts = sizes - WINDOW + 1  # suffixes of each stretch
        owner = np.repeat(np.arange(len(sizes)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        suffixes = np.lib.stride_tricks.sliding_window_view(flat, WINDOW)[(np.cumsum(sizes) - sizes)[owner] + offset]
        suffixes = np.ascontiguousarray(suffixes).view(np.dtype((np.void, 8 * WINDOW))).ravel()
        order = np.argsort(suffixes, kind="stable")
        new_node = np.append(True, suffixes[order[1:]] != suffixes[order[:-1]])
        leaves = np.diff(np.append(np.flatnonzero(new_node), len(order)))
        repeated = np.empty(len(order), bool)
        repeated[order] = np.repeat(leaves > 1, leaves)

        at = group["start"].to_numpy()[owner] + offset
        edge = np.append(True, owner[1:] != owner[:-1])
        begins = np.flatnonzero(repeated & (edge | ~np.append(False, repeated[:-1])))
        stops = np.flatnonzero(repeated & (np.append(edge[1:], True) | ~np.append(repeated[1:], False)))
        keys = group["key"].combine_chunks()
        nothing = pa.nulls(len(begins), pa.binary())
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(owner[begins])), pa.array(at[begins], pa.int32()), pa.array(at[stops] + 1, pa.int32()), nothing], schema=REPEATS)

        first = order[new_node]
        first = first[group["parts"].to_numpy()[owner[first]] > 1]
        if len(first):
            alone = ~repeated[first]
            places = pa.array(np.where(alone, owner[first], 0), mask=~alone)
            digests = pa.array([xxh3_128_digest(suffix.tobytes()) for suffix in suffixes[first]], pa.binary())
            yield pa.RecordBatch.from_arrays([keys.take(places), pa.array(at[first], pa.int32()), pa.array(at[first] + 1, pa.int32()), digests], schema=REPEATS)


def _repeated_windows(cut: DataFrame) -> DataFrame:
    """`key, start, stop`: windows from start to before stop are repeated."""
    grouped = cut.repartition("end", "part").sortWithinPartitions("end", "part")
    found = grouped.mapInArrow(_deep_nodes, "key binary, start int, stop int, window binary")
    like = Window.partitionBy(F.coalesce("window", F.concat("key", F.col("start").cast("string").cast("binary"))))
    found = found.withColumn("parts", F.count("*").over(like))
    return found.where("window is null or (parts > 1 and key is not null)").select("key", "start", "stop")


def _cleaned(docs: DataFrame, ends: DataFrame) -> DataFrame:
    """`key, n_removed, text` of each distinct text that has repeats, without them."""

    def rows(keys: list, texts: list, repeats: list) -> Iterator[tuple]:
        for key, text, windows in zip(keys, texts, repeats, strict=True):
            words = text.split()
            depth = np.zeros(len(words) + 1, np.int64)
            for window in windows:
                depth[window["start"]] += 1
                depth[window["stop"] + WINDOW - 1] -= 1
            kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
            yield key, len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()

    texts = _distinct_texts(docs)
    repeats = _repeated_windows(_cut(texts.join(_candidates(ends), "key")))
    repeats = repeats.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("repeats"))
    return map_rows(texts.join(repeats, "key").select("key", "text", "repeats"), rows, "key binary, n_removed bigint, text string")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """For each row of `docs` (doc_id, text): `doc_id, n_words, n_removed` and `kept_sha256`, the digest
    of the words that stay, joined by single spaces. A null text is empty; texts of under 35 words keep
    all; of texts that occur several times, repeated rows included, longer ones keep nothing."""
    ends = stored(_prefix_ends(docs), "prefix-ends")
    cleaned = _cleaned(docs, ends).select("key", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
    copied = ends.where(F.col("n_words") >= WINDOW).groupBy("key").count().where("count > 1").select("key", F.lit(True).alias("copied"))
    changed = cleaned.join(copied, "key", "full")
    found = ends.drop("ends").join(changed, "key", "left")
    return found.select(
        "doc_id",
        "n_words",
        F.when(F.col("copied"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"),
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with the words of repeated passages taken out of `text`; the words that stay are joined by
    single spaces. A text without repeats stays as it is. Texts that occur several times count as
    repeats of each other, so drop copies first. Other columns stay and may have any name."""
    ends = stored(_prefix_ends(docs), "prefix-ends")
    copied = ends.where(F.col("n_words") >= WINDOW).groupBy("key").count().where("count > 1").select("key", F.lit("").alias("text"))
    cleaned = _cleaned(docs, ends).select("key", "text").join(copied, "key", "left_anti").union(copied)
    before, after = docs.alias("before"), cleaned.alias("after")
    key = F.unhex(F.md5(F.coalesce("before.text", F.lit(""))))
    columns = [F.coalesce("after.text", "before.text").alias("text") if name == "text" else F.col(f"before.`{name}`") for name in docs.columns]
    return before.join(after, key == F.col("after.key"), "left").select(columns)
