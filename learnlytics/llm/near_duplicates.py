"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents are linked when their sets of distinct shingles (runs of five words) have a Jaccard
similarity of at least 0.8. The join is exact and follows the prefix-filter scheme:

1. Documents with equal sets collapse to one representative.
2. All shingles get one global order, rare ones first. Two sets that are similar enough must share
   a shingle among the first ``n - ceil(0.8 n) + 1`` of each, its *prefix*. Shingles that only one
   document has come first, so a document with enough of them has no partner and drops out.
3. Representatives meet in the lists of their prefix shingles. A length filter and a positional
   filter (how many shingles can still match after this one) discard pairs, and so does a suffix
   filter: sets that differ in many parities of hashed shingles differ in at least as many shingles.
   What is left is verified on the sets themselves, once per pair.
4. Only links that connect something matter. In each round a document is paired with its most
   promising partner outside its own component, so a large group of near copies takes a few pairs
   per member. When a round brings nothing new, all remaining pairs between components are verified:
   no link between groups is lost.

Counting every shingle of a corpus would cost more than the corpus. Frequencies are needed only
for shingles that can be in a prefix, so the order is: shingles whose hash lies in the lowest
quarter by frequency, then all others by hash. A prefix is a fifth of a set, so this quarter
nearly always fills it, and where it doesn't the rest are taken by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from learnlytics.functions.sizing import broadcast_if_bounded
from learnlytics.llm.common import map_rows, stored
from learnlytics.llm.components import connected_components

WORDS = 5
SIMILARITY = 80  # percent
#: Share of all hash values whose shingles are ordered by frequency.
COUNTED = 0.25
#: Parities of hashed shingles that the suffix filter compares.
BITS = 1024
#: Documents of one shingle's list that meet in one task; longer lists are met block by block.
BLOCK = 4096
#: Documents that every other one in a list is compared with in the first round.
PIVOTS = 64
#: Cells of the sieve that keeps texts without candidates out of the later steps.
SIEVE = 1 << 23

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of `words` words. Words are runs of characters
    other than ASCII white space, A-Z in lower case. A shorter text is one shingle; a text without
    words (or none) has none."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxh3_64_digest, found)), ">u8").astype(np.uint64)
    size = min(words, len(hashes))
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MULTIPLIER + hashes[i : i + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIXER
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _prefix_length(n: int, similarity: int) -> int:
    return n - -(-similarity * n // 100) + 1


def enough_overlap(a: np.ndarray, b: np.ndarray, similarity: int = SIMILARITY) -> bool:
    """Whether two sorted sets, not both empty, are similar enough."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= similarity * (len(a) + len(b) - shared)


def parities(members: np.ndarray) -> bytes:
    """For each of BITS classes of hashes, whether the set has an odd number of them."""
    odd = np.bincount((members >> np.uint64(54)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, words: int = WORDS) -> DataFrame:
    """`docs` (doc_id, text, ...) to `doc_id, n_shingles, component_id`.

    component_id is the smallest doc_id reachable over links, the document's own without links.
    Documents without words have no shingles and no links. Other columns are ignored. A doc_id
    that repeats names one document per distinct text; rows whose doc_id is null are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sets = stored(_shingle_sets(docs, similarity, words), "shingle-sets")
    groups = sets.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("first"), F.first("n").alias("n"), F.first(F.size("counted")).alias("m"))
    groups = stored(groups, "equal-sets")
    prefixes = stored(_shared_prefixes(sets, groups, similarity), "prefixes")
    members = stored(_sets_of(docs, prefixes.select("doc_id"), words), "candidates")

    lists = stored(_lists(prefixes, members), "lists")

    found, links = lists.select("doc_id", F.col("doc_id").alias("component")).limit(0), None
    step = "first"
    while step != "done":
        pairs = stored(_promising(lists, found, similarity, step), "pairs")
        near = stored(_verified(pairs, members, similarity), "links")
        if not near.isEmpty():
            links = near if links is None else links.union(near)
            found = connected_components(links).toDF("doc_id", "component")
            links = found.toDF("a", "b")
        step = "done" if step == "every" else "every" if near.isEmpty() else "next"
    found = found.toDF("first", "component_id")

    classes = groups.join(found, "first", "left").select("same", F.coalesce("component_id", "first").alias("component_id"))
    return (
        sets.select("doc_id", F.col("n").alias("n_shingles"), "same")
        .join(classes, "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _shingle_sets(docs: DataFrame, similarity: int, words: int) -> DataFrame:
    """Per document the size `n` and digest `same` of its set, the `counted` shingles whose
    frequency matters, and as many `others` as the prefix may need besides."""
    edge = np.uint64(int(COUNTED * 2**64))

    def rows(ids: list, texts: list) -> Iterator[tuple]:
        for doc_id, text in zip(ids, texts, strict=True):
            found = shingles(text, words)
            n, m = len(found), int(np.searchsorted(found, edge))
            end = max(m, _prefix_length(n, similarity)) if n else 0
            signed = found[:end].view(np.int64)
            yield doc_id, n, xxh3_128_digest(found.tobytes()), signed[:m], signed[m:]

    return map_rows(docs, rows, "doc_id bigint, n int, same binary, counted array<bigint>, others array<bigint>")


def _shared_prefixes(sets: DataFrame, groups: DataFrame, similarity: int) -> DataFrame:
    """The prefix shingles (token, doc_id, n, pos) that more than one document has; pos is the
    shingle's place in the document's order, from 0."""
    sizes = sets.where("n > 0").withColumn("m", F.size("counted"))
    every = sizes.select(F.explode(F.concat("counted", "others")).alias("token"))
    frequent = every.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    # `pos` is the place of the shingles ordered by hash; the counted get theirs from the frequencies.
    listed = sizes.select("doc_id", "m", F.posexplode(F.concat("counted", "others")).alias("at", "token"))
    listed = listed.select("doc_id", "token", F.when(F.col("at") >= F.col("m"), F.col("at")).alias("pos"))
    ordered = listed.join(frequent, "token").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("pos").isNull(), F.struct("df", "token")))).alias("counted"),
        F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "token"))).alias("others"),
    )
    # Only now, with one row per document, do those leave that another one stands for.
    ordered = ordered.join(groups.select(F.col("first").alias("doc_id"), "n", "m"), "doc_id")
    length = F.col("n") - F.ceil(similarity * F.col("n") / 100).cast("int") + 1
    alone = F.col("m") - F.size("counted")
    inside = F.transform("counted", lambda x, i: F.struct((i + alone).alias("pos"), x["token"].alias("token")))
    chosen = ordered.select("doc_id", "n", length.alias("length"), F.explode(F.concat(inside, "others")).alias("x"))
    chosen = chosen.where("x.pos < length").select("x.token", "doc_id", "n", "x.pos")
    still = chosen.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    return chosen.join(still, "token")


def _sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """`doc_id, members, bits`: the sorted shingles of the wanted documents, and their parities.

    A sieve of fixed size, filled with hashes of the wanted ids, drops most other texts where they are
    read. The few that it lets through by chance do no harm: no list or pair names them.
    """
    cell = F.pmod(F.xxhash64("doc_id"), F.lit(SIEVE)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1), 7 - cell.bitwiseAND(7))
    marks = wanted.groupBy(F.shiftright(cell, 3).alias("at")).agg(F.bit_or(bit).alias("bits"))
    sieve = np.zeros(SIEVE // 8, np.uint8)
    found = marks.toArrow()  # at most one small row per byte of the sieve
    sieve[found["at"].to_numpy()] = found["bits"].to_numpy()

    def rows(ids: list, cells: list, texts: list) -> Iterator[tuple]:
        for doc_id, at, text in zip(ids, cells, texts, strict=True):
            if sieve[at >> 3] >> (7 - (at & 7)) & 1:
                members = shingles(text, words)
                yield doc_id, members.tobytes(), parities(members)

    return map_rows(docs.select("doc_id", cell.alias("cell"), "text"), rows, "doc_id bigint, members binary, bits binary")


def _lists(prefixes: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of `prefixes` with each document's parities. Near copies share most of their
    shingles; of shingles that the same documents have, the first in order stands for all."""
    same = [F.count("*").alias("df"), F.expr("bit_xor(xxhash64(doc_id))").alias("x"), F.expr("bit_xor(xxhash64(doc_id, 1))").alias("y")]
    tokens = prefixes.groupBy("token").agg(*same, F.sum("pos").alias("place"))
    first = tokens.groupBy("df", "x", "y").agg(F.min(F.struct("place", "token")).alias("least")).select("least.token", "df")
    return prefixes.drop("df").join(first, "token").join(members.select("doc_id", "bits"), "doc_id")


def _promising(lists: DataFrame, found: DataFrame, similarity: int, step: str) -> DataFrame:
    """Pairs (a, b) from different components of `found` that share a prefix shingle and pass the
    filters: in the steps "first" and "next" the best one for each document, else every one."""
    held = lists.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    # A long list is dealt to many tasks: one that lies in a single component is left out before that.
    long = held.where(F.col("df") > BLOCK).groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    held = held.join(stored(long.where("low = high").select("token"), "settled-lists"), "token", "left_anti")
    blocks = F.ceil(F.col("df") / BLOCK)
    held = held.withColumn("side", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    held = held.select("token", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"), "side", "doc_id", "component", "n", "pos", "bits")
    held = held.repartition("token", "i", "j").sortWithinPartitions("token", "i", "j")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            a, b = _meet(*group, similarity, step)
            if len(a):
                yield pa.RecordBatch.from_arrays([np.minimum(a, b), np.maximum(a, b)], ["a", "b"])

    return held.mapInArrow(run, "a bigint, b bigint").distinct()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows with equal (token, i, j), without token."""
    held = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:-1]]
        columns.append(np.frombuffer(b"".join(batch.columns[-1].to_pylist()), np.uint64).reshape(batch.num_rows, -1))
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns, strict=True)]
        token, i, j = columns[:3]
        cuts = np.flatnonzero((np.diff(token) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts, strict=False):
            yield [c[start:end] for c in columns[1:]]
        held = [c[cuts[-1] :] if len(cuts) else c for c in columns]
    if held is not None and len(held[0]):
        yield held[1:]


def _meet(i, j, side, doc_id, component, n, pos, bits, similarity: int, step: str) -> tuple[np.ndarray, np.ndarray]:
    """Promising pairs of one group's documents."""
    if i[0] != j[0]:
        left, right = np.flatnonzero(side == i[0]), np.flatnonzero(side == j[0])
    elif step == "first":  # those with few rare shingles are closest to what a group has in common
        left, right = np.arange(len(n)), np.argsort(pos, kind="stable")[:PIVOTS]
    else:
        names, sizes = np.unique(component, return_counts=True)
        left, right = np.flatnonzero(component != names[np.argmax(sizes)]), np.arange(len(n))
    a, b = [], []
    for at in range(0, len(left), 64):
        x, y = left[at : at + 64, None], right[None, :]
        both = n[x] + n[y]
        apart = np.bitwise_count(bits[x] ^ bits[y]).sum(axis=2, dtype=np.int64)
        least = -(-similarity * both // (100 + similarity))
        spare = np.minimum((both - apart) // 2, np.minimum(n[x], n[y])) - least  # length and suffix filter
        spare[(component[x] == component[y]) | (np.minimum(n[x] - pos[x], n[y] - pos[y]) < least)] = -1
        if step == "every":
            p, q = np.nonzero(spare >= 0)
        else:
            q = spare.argmax(axis=1) if spare.shape[1] else np.empty(0, np.int64)
            p = np.flatnonzero(spare[np.arange(len(q)), q] >= 0)
            q = q[p]
        a.append(doc_id[x[p, 0]])
        b.append(doc_id[y[0, q]])
    none = [np.empty(0, np.int64)]
    return np.concatenate(a or none), np.concatenate(b or none)


def _verified(pairs: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough. Only the sets that are in a pair travel."""
    sets = members.select("doc_id", "members")
    second = sets.toDF("b", "in_b").join(pairs.select("b"), "b", "left_semi")
    both = pairs.join(sets.toDF("a", "in_a"), "a").join(second, "b").select("a", "b", "in_a", "in_b")

    def rows(a: list, b: list, in_a: list, in_b: list) -> Iterator[tuple]:
        for x, y, one, other in zip(a, b, in_a, in_b, strict=True):
            if enough_overlap(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64), similarity):
                yield x, y

    return map_rows(both, rows, "a bigint, b bigint")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """`docs` without near-duplicates: of every group the document with the smallest doc_id stays,
    once. Keeps the columns of `docs`. Rows whose doc_id is null are compared with each other only for
    equal texts."""
    dropped = near_duplicates(docs).where("component_id <> doc_id").select("doc_id").alias("dropped")
    kept = docs.alias("row").join(dropped, F.col("row.doc_id") == F.col("dropped.doc_id"), "left_anti")
    # ids that several rows have are few, so that only these rows are shuffled
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_bounded(repeated).alias("repeated")
    same = F.col("row.doc_id").eqNullSafe(F.col("repeated.doc_id"))
    once = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").union(once)
