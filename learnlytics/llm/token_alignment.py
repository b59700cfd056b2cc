"""Which tokens of two tokenizers stand for the same text.

Both cut the same bytes into tokens, so a token's place is its end in bytes. The ends of both are
walked side by side. Mostly the tokenizers agree for a while: token i of one ends where token
i + shift of the other does. Such a stretch is skipped by comparing ever more tokens at the current shift at once. Where the
ends differ, the side that is behind moves on until both end together again; that closes a group of
several tokens and gives the new shift.

Tokens that end together are linked. Counted over a corpus, links tell which token of one vocabulary
stands for which of the other, for instance to carry embeddings over.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from learnlytics.functions.sizing import broadcast_if_bounded
from learnlytics.llm.common import map_rows, stored

#: How byte-level vocabularies cut text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens compared at first where two tokenizers may agree for a while.
PROBE = 8


def vocabulary_bytes(tokenizer: str) -> dict[int, bytes]:
    """The bytes of every ordinary token of a byte-level tokenizer, given as JSON. Its vocabulary
    writes printable bytes as themselves and all others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)) - set(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(tokenizer)
    special = {token["id"] for token in content["added_tokens"]}
    return {i: bytes(byte[c] for c in token) for token, i in content["model"]["vocab"].items() if i not in special}


class Side:
    """One tokenizer: how it encodes, the bytes of each token and their number."""

    def __init__(self, encode: Callable[[str], list[int]], tokens: dict[int, bytes]):
        self.encode = encode
        self.bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        if max(map(len, self.bytes)) > 255:
            raise ValueError("a token has more than 255 bytes")
        self.lengths = np.array([len(token) for token in self.bytes], np.uint8)


def shared_ends(a: bytes, b: bytes) -> np.ndarray:
    """Index pairs (2 x n) of the tokens that end together, from the token lengths of two tokenizers
    that cut the same bytes. From a shared end on, ends agree for as long as lengths do."""
    stretches, size = [], len(a)
    i = j = from_i = from_j = 0
    width = PROBE
    while i < size:
        if a[i : i + width] == b[j : j + width]:
            i, j, width = i + width, j + width, 2 * width
        elif width > PROBE:
            width = PROBE
        else:
            while a[i] == b[j]:
                i, j = i + 1, j + 1
            stretches.append((from_i, from_j, i - from_i))
            ahead = a[i] - b[j]
            i, j = i + 1, j + 1
            while ahead:
                if ahead < 0:
                    ahead, i = ahead + a[i], i + 1
                else:
                    ahead, j = ahead - b[j], j + 1
            from_i, from_j = i - 1, j - 1
    stretches.append((from_i, from_j, size - from_i))
    starts_a, starts_b, lengths = np.array(stretches).T
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.array([np.repeat(starts_a, lengths) + within, np.repeat(starts_b, lengths) + within])


class Aligner:
    """Aligns a byte-level tokenizer (JSON) with a SentencePiece model (bytes). The model puts a space
    in front of each text, so the first tokenizer is given one too."""

    def __init__(self, tokenizer: str, model: bytes):
        ranks = vocabulary_bytes(tokenizer)
        merges = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks={token: i for i, token in ranks.items()}, special_tokens={})
        pieces = SentencePieceProcessor(model_proto=model)
        tokens = {}
        for i in range(pieces.get_piece_size()):
            piece = pieces.id_to_piece(i)
            if not pieces.is_control(i) and not pieces.is_unknown(i):
                tokens[i] = bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
        self.first = Side(lambda text: merges.encode_ordinary(" " + text), ranks)
        self.second = Side(pieces.encode, tokens)
        #: Decimal ids of the first, then of the second tokenizer, with the mark that follows them
        #: within a group and at the end of their side of it.
        self.sizes = len(self.first.bytes), len(self.second.bytes)
        marks = zip(self.sizes * 2, (b",", b",", b"|", b";"), strict=True)
        within_a, within_b, last_a, last_b = ([b"%d" % i + mark for i in range(size)] for size, mark in marks)
        self.decimal = np.array(within_a + last_a + within_b + last_b, object)

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each text, ids of both tokenizers and the index pairs of the tokens that end together.
        All are empty if there is no text, or if pieces stand for other bytes than the text's. One
        tokenizer after the other works on all texts: in turns, each would find its tables gone from
        the processor's cache."""
        pieces = [self.second.encode(text) if text else [] for text in texts]
        for i, ids in enumerate(pieces):
            if ids and b"".join(map(self.second.bytes.__getitem__, ids)) != b" " + texts[i].encode():
                pieces[i] = []
        tokens = [self.first.encode(text) if ids else [] for text, ids in zip(texts, pieces, strict=True)]
        for a, b in zip(tokens, pieces, strict=True):
            a, b = np.array(a, np.int64), np.array(b, np.int64)
            yield a, b, shared_ends(self.first.lengths[a].tobytes(), self.second.lengths[b].tobytes())

    def listing(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> bytes:
        """The groups between shared ends as text: `a1,a2|b1;a3|b2,b3`."""
        last_a, last_b = ends
        size_a, size_b = self.sizes
        a, b = a.copy(), b + 2 * size_a
        a[last_a] += size_a
        b[last_b] += size_b
        marked = np.empty(len(a) + len(b), np.int64)
        marked[np.arange(len(a)) + np.repeat(np.append(0, last_b[:-1] + 1), np.diff(last_a, prepend=-1))] = a
        marked[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = b
        return b"".join(self.decimal[marked].tolist())[:-1]


def _per_text(docs: DataFrame, tokenizer: str, model: bytes, row: Callable, schema: str) -> DataFrame:
    def rows(doc_ids: list, texts: list) -> Iterator[tuple]:
        if not held:
            held.append(Aligner(tokenizer, model))
        for doc_id, aligned in zip(doc_ids, held[0].align(texts), strict=True):
            yield doc_id, *row(held[0], *aligned)

    held: list = []
    return map_rows(docs.select("doc_id", "text"), rows, f"doc_id bigint, {schema}", size=64)


def align_documents(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """`doc_id, a_ids, b_ids, a_ends, b_ends` for each row of `docs`: the ids under both tokenizers, and
    the indexes (from 0) of the tokens that end together. A null or empty text has no tokens, nor has
    one that a tokenizer changes, such as a text with the mark that the model writes for spaces."""
    schema = "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>"
    return _per_text(docs, tokenizer, model, lambda aligner, a, b, ends: (a, b, *ends), schema)


def alignment_digests(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """What `align_documents` finds, in figures for each row of `docs`: `doc_id, n_a, n_b, n_groups,
    n_links`, the SHA-256 `groups_sha256` of the groups (empty without tokens) and, with links of the
    same two ids counted over all rows: `n_best`, the links to which no other has a higher count with
    the same second id, and `count_sum`, the counts of all its links together."""

    def row(aligner: Aligner, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> tuple:
        pairs, times = np.unique(a[ends[0]] << 32 | b[ends[1]], return_counts=True)
        digest = sha256(aligner.listing(a, b, ends)).hexdigest() if len(a) else ""
        return len(a), len(b), ends.shape[1], digest, pairs >> 32, pairs & 0xFFFFFFFF, times

    schema = "n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, a array<int>, b array<int>, times array<int>"
    found = _per_text(docs, tokenizer, model, row, schema)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "token-alignment")
    links = found.select("row", F.inline(F.arrays_zip("a", "b", "times"))).withColumn("pair", F.shiftleft(F.col("a").cast("long"), 32) + F.col("b"))
    counts = stored(links.groupBy("pair").agg(F.sum("times").alias("count")), "token-links")
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    counts = counts.select("pair", "count", second).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    scores = links.join(broadcast_if_bounded(counts, 64 << 20), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    return found.join(scores, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
