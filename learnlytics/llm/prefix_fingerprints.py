"""Document fingerprints from prefix polynomial hashes.

An array of polynomial hashes of all prefixes answers whether any two spans of text are equal, and a
binary search over it finds how far two texts agree from given places. A document's fingerprint keeps
the hash of the whole text, a few marks of the array, and the hashes of spans that end where the text
itself says so. Equal passages have equal spans wherever they lie, so the likeness of two documents
follows without their texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Modulus and bases of the two hashes: together they tell texts apart, the first alone marks.
PRIME = (1 << 31) - 1
BASES = (1_000_003, 998_244_353)
#: Marks per direction at most.
MARKS = 32
#: Characters whose hash decides whether a span ends after them, a power of two.
WINDOW = 8
#: Hexadecimal digits of a span: rank of its end, length, hash.
SPAN = 1 + 8 + 8

_MULTIPLIER = 0x9E3779B97F4A7C15


class Powers:
    """Powers of the bases and of the first one's inverse modulo PRIME, computed as far as texts have
    needed them."""

    def __init__(self):
        self.table = np.ones((3, 1), np.uint64)

    def upto(self, n: int) -> np.ndarray:
        while self.table.shape[1] < n:
            size = self.table.shape[1]
            factor = np.array([[pow(base, size, PRIME)] for base in (*BASES, pow(BASES[0], -1, PRIME))], np.uint64)
            self.table = np.hstack([self.table, self.table * factor % np.uint64(PRIME)])
        return self.table[:, :n]


class PrefixHashes:
    """Hashes of all prefixes of a text, by code points."""

    def __init__(self, text: str, powers: Powers):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
        self.size, self.codes, self.powers = len(codes), codes, powers
        self.sums = np.zeros((2, self.size + 1), np.uint64)
        np.cumsum(codes * powers.upto(self.size)[:2] % np.uint64(PRIME), axis=1, out=self.sums[:, 1:])
        self.sums %= np.uint64(PRIME)

    def span(self, start: int, end: int, which: int = 0) -> int:
        """Hash of a span, the same wherever the span lies."""
        found = int(self.sums[which, end]) - int(self.sums[which, start])
        return found * pow(BASES[which], -start, PRIME) % PRIME

    def equal(self, start: int, other: PrefixHashes, at: int, size: int) -> bool:
        return all(self.span(start, start + size, w) == other.span(at, at + size, w) for w in (0, 1))

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """Length of the longest equal spans that begin at `start` here and at `at` in `other`."""
        most = min(self.size - start, other.size - at)
        return bisect_left(range(1, most + 1), True, key=lambda size: not self.equal(start, other, at, size))

    def spans(self, radius: int) -> str:
        """The text cut into spans. One ends after each window whose hash is less than all others within
        `radius` places, a power of two; the end's rank says how often the radius can double with this
        still true."""
        mixed, width = self.codes, 1
        while width < WINDOW:
            mixed = mixed[:-width] * np.uint64(pow(_MULTIPLIER, width, 1 << 64)) + mixed[width:]
            width *= 2
        mixed = mixed * np.uint64(_MULTIPLIER)
        places, most = len(mixed), np.uint64(2**64 - 1)
        before = np.append(most, np.minimum.accumulate(mixed))  # least of all places before each
        least, width = np.append(mixed, most), 1  # least of the `width` places from each on
        ends, ranks = None, np.full(places, -1)
        while width <= radius or len(ends) and width < 2 * places:
            if width >= radius:
                ends = np.flatnonzero(mixed < least[1:]) if ends is None else ends[mixed[ends] < least[ends + 1]]
                ends = ends[mixed[ends] < np.where(ends >= width, least[np.maximum(ends - width, 0)], before[ends])]
                ranks[ends] += 1
            least[:-width] = np.minimum(least[:-width], least[width:])
            width *= 2
        cuts = np.flatnonzero(ranks >= 0)
        stops = np.append(cuts + WINDOW, self.size)
        starts = np.append(0, stops[:-1])
        prime = np.uint64(PRIME)
        hashes = (self.sums[0, stops] + prime - self.sums[0, starts]) % prime * self.powers.upto(self.size + 1)[2, starts] % prime
        found = zip([*ranks[cuts].tolist(), 15], (stops - starts).tolist(), hashes.tolist(), strict=True)
        return "".join(f"{min(rank, 15):x}{size:08x}{value:08x}" for rank, size, value in found)

    def fingerprint(self) -> str:
        """``size-step-hash-marks-marks-spans``: hashes of the first and of the last 1, 2, ... steps of
        the text, and its spans. Steps are powers of two, so marks and spans of texts of different length
        can be compared."""
        step = 1
        while self.size > MARKS * step:
            step *= 2
        ends = range(step, self.size + 1, step)
        first = "".join(f"{int(self.sums[0, end]):08x}" for end in ends)
        last = "".join(f"{self.span(self.size - end, self.size):08x}" for end in ends)
        whole = "".join(f"{int(total):08x}" for total in self.sums[:, -1])
        return f"{self.size}-{step}-{whole}-{first}-{last}-{self.spans(_radius(step))}"


def _radius(step: int) -> int:
    return max(1, step // 4)


def _joined(spans: str, raised: int) -> list[str]:
    """Length and hash of each span; those that end at a rank below `raised` are joined with the next."""
    if not raised:
        return [spans[i + 1 : i + SPAN] for i in range(0, len(spans), SPAN)]
    found, size, total = [], 0, 0
    for i in range(0, len(spans), SPAN):
        total = (total + int(spans[i + 9 : i + SPAN], 16) * pow(BASES[0], size, PRIME)) % PRIME
        size += int(spans[i + 1 : i + 9], 16)
        if int(spans[i], 16) >= raised:
            found.append(f"{size:08x}{total:08x}")
            size = total = 0
    return found


def _inside(spans: list[str], wanted: set[str], start: int, end: int) -> Counter:
    """Characters between `start` and `end` in each of the wanted spans."""
    found, at = Counter(), 0
    for span in spans:
        after = at + int(span[:8], 16)
        if span in wanted:
            found[span] += max(0, min(after, end) - max(at, start))
        at = after
    return found


def likeness(one: str, other: str) -> float:
    """Share of the longer text that two fingerprints show to be common: what both begin with, what both
    end with, and the spans between that both have. 1 for equal texts only, 0 when nothing is common. The
    beginning and the end are exact to one step; a difference between them costs the span it is in."""
    if one == other:
        return 1.0
    (n, step, _, first, last, spans), (m, other_step, _, other_first, other_last, other_spans) = one.split("-"), other.split("-")
    n, m, step, other_step = int(n), int(m), int(step), int(other_step)
    wide = max(step, other_step)
    steps = min(n, m) // wide

    def common(marks: str, others: str) -> int:
        """Prefixes agree up to some length and differ from there on: a binary search finds it."""
        a, b = 8 * (wide // step), 8 * (wide // other_step)
        return bisect_left(range(1, steps + 1), True, key=lambda k: marks[k * a - 8 : k * a] != others[k * b - 8 : k * b])

    start, end = wide * common(first, other_first), wide * common(last, other_last)
    radius = _radius(wide)
    raised, other_raised = ((radius // _radius(x)).bit_length() - 1 for x in (step, other_step))
    a, b = _joined(spans, raised), _joined(other_spans, other_raised)
    both = set(a).intersection(b)
    between = (_inside(a, both, start, n - end) & _inside(b, both, start, m - end)).total() if both else 0
    longer = max(n, m)
    return min(start + end + between, n, m, longer - 1) / longer


def edited_text(text: str, following: str) -> str:
    """`text` with its last half replaced by as much of the beginning of `following`."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprints(docs: DataFrame) -> DataFrame:
    """`doc_id, n_chars, fingerprint, edited_sha256, edited_fingerprint, near_edited, near_next`.

    Each document is compared with the next one by doc_id (the last with the first) and with its own
    edited text. A null text is empty. Rows with the same doc_id follow each other in order of their
    text; rows whose doc_id is null have no place in the order and are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, out = Powers(), []
        held, block = None, None
        for batch in batches:
            for at, extra, doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                hashes = PrefixHashes(text, powers).fingerprint()
                if held and block == at:
                    before, its_text, its_hashes = held
                    edited = edited_text(its_text, text)
                    changed = PrefixHashes(edited, powers).fingerprint()
                    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
                    near = likeness(its_hashes, changed), likeness(its_hashes, hashes)
                    out.append((before, len(its_text), its_hashes, digest, changed, *near))
                held, block = None if extra else (doc_id, text, hashes), at
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out, strict=True)], names)
                out = []

    names = ["doc_id", "n_chars", "fingerprint", "edited_sha256", "edited_fingerprint", "near_edited", "near_next"]
    kinds = ["bigint", "bigint", "string", "string", "string", "double", "double"]
    return _in_order(docs).mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds, strict=True))))


def _in_order(docs: DataFrame) -> DataFrame:
    """`block, extra, doc_id, text` in ascending order within each block. Blocks are ranges of
    doc_id; each ends with the first row of the next one, marked as extra."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted(set(docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.1 / blocks)))

    def block_of(ids: pa.Array) -> np.ndarray:
        return np.searchsorted(edges, ids.to_numpy(zero_copy_only=False), "right")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(block_of(batch.column(0)), pa.int32()), batch.column(0)], ["block", "doc_id"])

    placed = docs.select("doc_id").mapInArrow(place, "block int, doc_id bigint")
    starts = sorted(map(tuple, placed.groupBy("block").agg(F.min("doc_id")).collect()))
    #: The block before, for the first doc_id of each block.
    before = {first: starts[i - 1][0] for i, (_, first) in enumerate(starts)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            again = [i for i, doc_id in enumerate(ids.to_pylist()) if doc_id in before]
            for rows, blocks, extra in (
                (batch, block_of(ids), False),
                (batch.take(pa.array(again, pa.int64())), [before[ids[i].as_py()] for i in again], True),
            ):
                yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([extra] * rows.num_rows, pa.bool_()), *rows.columns], names)

    names = ["block", "extra", "doc_id", "text"]
    dealt = docs.mapInArrow(deal, "block int, extra boolean, doc_id bigint, text string")
    return dealt.repartition(blocks, "block").sortWithinPartitions(*names)
