"""Stretches of text that repeat themselves: runs of words with a period.

Generated pages and broken extractions repeat a phrase over and over. A *run* is a stretch of words
with period q (words q apart are equal) that is at least three periods long and cannot be extended.

Runs are found while words are appended. Of every completed block of 2^k words that begins at a
multiple of 2^k, a catcher is kept. It watches the next words for a copy of its block that begins
2^k to 2^(k+1) - 1 words after it; the lowest level also takes all shorter distances. A run of three
periods always holds a block and such a copy. A catch is then compared word by word in both
directions, which gives the whole run; further catches in the same run, or at a multiple of a known
run's period, tell nothing new. So each appended word costs one comparison per level, and memory
holds the text and less than four names of blocks per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.common import map_rows

#: The shortest run, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SquareCatchers:
    """Runs of at least `least` words in a text that grows."""

    def __init__(self, least: int = LEAST_WORDS):
        self.least = least
        #: Lowest level: the largest blocks that any run must hold twice.
        self.lowest = 1 << ((least + 2) // 3).bit_length() - 1
        self.numbers: dict = {}
        self.words = np.empty(0, np.int64)
        #: By level: the first block start whose name is held, and the names from there on.
        self.names: list[tuple[int, np.ndarray]] = []
        #: Stretches [start, end, period], and the latest of each period.
        self.stretches: list[list[int]] = []
        self.latest: dict[int, list[int]] = {}

    def append(self, words: Sequence) -> None:
        """Go on with the text."""
        number, before = self.numbers, len(self.words)
        new = np.fromiter((number.setdefault(word, len(number)) for word in words), np.int64, len(words))
        self.words = np.concatenate([self.words, new])
        for stretch in self.stretches:
            if stretch[1] == before:
                stretch[1] += self._equal(before - stretch[2], before)
        size, level, block = len(self.words), 0, 1
        names = new.astype(np.uint64) * MULTIPLIER
        while True:
            if level == len(self.names):
                self.names.append((0, np.empty(0, np.uint64)))
            at, held = self.names[level]
            fresh = at + len(held)
            held = np.concatenate([held, names])
            if block >= self.lowest and len(names):
                self._catch(at, held, fresh, block)
            keep = max(at, size - 3 * block + 1)
            self.names[level] = keep, held[keep - at :]
            if 2 * block > size:
                break
            # the names of blocks twice as long that the new words complete
            first = max(0, before - 2 * block + 1)
            left, right = held[first - at : len(held) - block], held[first - at + block :]
            names = (left ^ left >> np.uint64(29)) * MULTIPLIER + right
            level, block = level + 1, 2 * block

    def runs(self) -> list[tuple[int, int, int]]:
        """`start, length, period` of all runs so far, by start, then period."""
        found: dict[tuple[int, int], int] = {}
        for start, end, period in self.stretches:
            if end - start >= max(self.least, LEAST_PERIODS * period):
                found[start, end] = min(period, found.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in found.items())

    def _catch(self, at: int, names: np.ndarray, fresh: int, block: int) -> None:
        """Compare the blocks that begin at `fresh` or later with the catchers in reach."""
        copies = np.arange(fresh, at + len(names))
        for back in (block, 0) if block == self.lowest else (block,):
            blocks = copies - copies % block - back
            inside = blocks >= at
            hit = np.flatnonzero(inside & (blocks < copies) & (names[copies - at] == names[np.where(inside, blocks - at, 0)]))
            if len(hit):
                self._follow(blocks[hit], copies[hit], block)

    def _follow(self, blocks: np.ndarray, copies: np.ndarray, block: int) -> None:
        periods = copies - blocks
        new = np.ones(len(blocks), bool)
        for start, end, period in self.stretches:
            if end - start >= 2 * period and end - start > block:
                inside = slice(np.searchsorted(blocks, start), np.searchsorted(copies, end - block, "right"))
                new[inside] &= periods[inside] % period != 0
        for one, copy in zip(blocks[new].tolist(), copies[new].tolist(), strict=True):
            known = self.latest.get(copy - one)
            if known and known[0] <= one and copy + block <= known[1]:
                continue
            length = self._equal(one, copy)
            if length >= block:  # else only the names are equal
                start = one - self._equal(one - 1, copy - 1, -1)
                self.latest[copy - one] = stretch = [start, copy + length, copy - one]
                self.stretches.append(stretch)

    def _equal(self, i: int, j: int, step: int = 1) -> int:
        """How many words from i and from j > i on are equal, forwards or backwards."""
        words, count, width = self.words, 0, 32
        most = len(words) - j if step > 0 else i + 1
        while count < most:
            width = min(width, most - count)
            if step > 0:
                same = words[i + count : i + count + width] == words[j + count : j + count + width]
            else:
                same = (words[i - count - width + 1 : i - count + 1] == words[j - count - width + 1 : j - count + 1])[::-1]
            if not same.all():
                return count + int(same.argmin())
            count, width = count + width, 2 * width
        return count


def collapse_runs(docs: DataFrame) -> DataFrame:
    """`doc_id, runs, text` for each row of `docs` (doc_id, text): the runs as an array of `start,
    length, period` in words, by start, then period, and the text without the words that a run holds
    after its first period, joined by single spaces. A null text is empty; an empty or plain text has
    no runs; rows may repeat, and other columns don't matter."""

    def rows(doc_ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(doc_ids, texts, strict=True):
            words = (text or b"").split()
            runs = []
            if len(words) >= LEAST_WORDS:
                catchers = SquareCatchers()
                catchers.append(words)
                runs = catchers.runs()
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            yield doc_id, [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(words).decode()

    columns = docs.select("doc_id", F.col("text").cast("binary"))
    return map_rows(columns, rows, "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """What `collapse_runs` finds, in digests: `doc_id, n_runs`; `start, length, period` and
    `exponent_milli` (thousandths of a period) of the run with most periods, null without runs, ties to
    the smallest start, then period; `runs_sha256` over a line `start,length,period` per run and
    `collapsed_sha256` over the remaining text."""

    def more_periods(a, b):
        lead = b["length"] * a["period"] - a["length"] * b["period"]
        order = F.when(lead != 0, lead).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(order).cast("int")

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("best", F.get(F.array_sort("runs", more_periods), F.lit(0)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
