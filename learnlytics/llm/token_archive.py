"""Token ids of a corpus in a binary archive made for reading single short documents.

Each document's ids are compressed by themselves, so one can be read without its neighbours. Short
documents compress badly alone; a dictionary trained on id arrays, shared by all, makes up for it.
The archive is a folder of Parquet files that Spark writes and commits. Each row is a pack:

===========  ===================================================================================
part, pack   the file's place in the order of doc_id, and the pack's within it
dictionary   SHA-256 of the dictionary that the frames need (in the folder ``dictionary``)
doc_ids      the pack's documents, in order
offsets      where each document's frame begins in ``frames``, and the end of the last one
starts       ids of the part before each document, and before the next pack
frames       zstd frames of little-endian ids, two or four bytes each
===========  ===================================================================================
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from learnlytics.llm.common import map_rows

#: Short documents whose ids train the dictionary, the longest of them, and the dictionary's size.
SAMPLE, SHORT, DICTIONARY_BYTES = 2000, 4000, 65_536
PACK_BYTES = 1 << 20
#: Texts in which letters, numbers and marks are told apart by LETTERS and digits alone, and their parts.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
SIMPLE = re.compile(f"[\\t\\n\\r -~{LETTERS}‐-‧]*")
PARTS = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[^\\s0-9{LETTERS}]+|\\s+(?!\\S)|\\s+")
#: A part always begins at a space before another character.
WORD_START = re.compile(r"(?= \S)")
#: How byte-level vocabularies write each byte: those that are not printable as the characters from 256 on.
HIDDEN = {byte: chr(256 + i) for i, byte in enumerate([*range(33), *range(127, 161), 173])}
WRITTEN = "".join(HIDDEN.get(byte, chr(byte)) for byte in range(256))
PACKS = "part int, pack int, dictionary string, doc_ids array<bigint>, offsets array<bigint>, starts array<bigint>, frames binary"


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's JSON, read where the job starts and sent along with it. The default is
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class KnownParts(dict):
    """The ids, as bytes, of parts of texts that a byte-level tokenizer encodes by themselves. The library
    encodes a part when it is first met. Long ones, which seldom recur, are not kept. When MOST are held,
    those not met again before there are as many new ones are dropped."""

    MOST, LONGEST = 1 << 18, 32

    def __init__(self, tokenizer: Tokenizer, size: int):
        self.tokenizer, self.merge, self.size, self.older = tokenizer, tokenizer.model.tokenize, size, {}

    def encode(self, text: str) -> bytes:
        return self.pack(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def pack(self, ids: Iterable[int]) -> bytes:
        return b"".join([i.to_bytes(self.size, "little") for i in ids])

    def __missing__(self, part: str) -> bytes:
        found = self.older.get(part)
        if found is None:
            if SIMPLE.fullmatch(part):
                found = self.pack([token.id for token in self.merge(charmap_decode(part.encode(), "strict", WRITTEN)[0])])
            else:
                found = self.encode(part)
        if len(part) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.older = dict(self)
                self.clear()
            self[part] = found
        return found


class Encoder:
    """Ids of texts under a tokenizer given as JSON, as little-endian integers of the size that its
    vocabulary needs. Strings that look like special tokens are ordinary text.

    Byte-level tokenizers cut texts into words, numbers, marks and white space before they merge bytes,
    which takes the library far longer than merging. So texts of Latin letters and common marks are cut
    here, others only at spaces, and a part that recurs is encoded once. Other tokenizers get whole texts."""

    BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}

    def __init__(self, tokenizer: str):
        library = Tokenizer.from_str(tokenizer)
        library.encode_special_tokens = True
        size = 2 if library.get_vocab_size() <= 1 << 16 else 4
        self.kind = f"<u{size}"
        self.known = KnownParts(library, size)
        content = json.loads(tokenizer)
        self.in_parts = (
            content["model"]["type"] == "BPE"
            and not content["model"].get("dropout")
            and self.BYTE_LEVEL.items() <= (content["pre_tokenizer"] or {}).items()
            and not (content["normalizer"] or content["truncation"] or content["padding"])
            and all(token["special"] for token in content["added_tokens"])
        )

    def ids(self, text: str | None, *more: int) -> np.ndarray:
        if not self.in_parts:
            found = [self.known.encode(text or "")]
        elif SIMPLE.fullmatch(text or ""):
            found = map(self.known.__getitem__, PARTS.findall(text or ""))
        else:
            words = (PARTS.findall(word) if SIMPLE.fullmatch(word) else [word] for word in WORD_START.split(text))
            found = map(self.known.__getitem__, chain.from_iterable(words))
        return np.frombuffer(b"".join([*found, self.known.pack(more)]), self.kind)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> Encoder:
    """One encoder for all tasks of a Python process, with the words it has met."""
    return Encoder(tokenizer)


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A dictionary from the SAMPLE documents of up to SHORT characters whose hashed ids are lowest.
    Empty when they are too few or too alike to train on; frames then need none."""
    short = docs.where(F.length("text").between(1, SHORT)).withColumn("place", F.xxhash64("doc_id"))
    # The places alone first: every task sends its SAMPLE lowest, which would be many whole texts.
    last = short.select("place").orderBy("place").limit(SAMPLE).agg(F.max("place")).first()[0]
    lowest = short.where(F.col("place") <= F.lit(last)).orderBy("place", "doc_id", "text").limit(SAMPLE)
    encoder = shared_encoder(tokenizer)
    samples = [encoder.ids(row.text).tobytes() for row in lowest.select("text").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text) and write the archive to `path`, a new folder, in ascending order
    of doc_id. Each document ends with `end_id`; a null text has nothing else. Rows with the same
    doc_id are kept in order of their text; a null doc_id comes first."""
    dictionary = train_dictionary(docs, tokenizer)
    name = sha256(dictionary).hexdigest()
    docs.sparkSession.createDataFrame([(name, bytearray(dictionary))], "name string, bytes binary").write.parquet(f"{path}/dictionary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=shared).compress
        part, pack, start = TaskContext.get().partitionId(), 0, 0
        ids, offsets, starts, frames = [], [0], [0], []

        def done() -> pa.RecordBatch:
            row = {"part": part, "pack": pack, "dictionary": name, "doc_ids": ids, "offsets": offsets, "starts": starts, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                tokens = encoder.ids(text, end_id)
                frames.append(compress(tokens.tobytes()))
                ids.append(doc_id)
                start += len(tokens)
                offsets.append(offsets[-1] + len(frames[-1]))
                starts.append(start)
                if offsets[-1] >= PACK_BYTES:
                    yield done()
                    pack, ids, offsets, starts, frames = pack + 1, [], [0], [start], []
        if ids:
            yield done()

    schema = pa.schema(
        [("part", pa.int32()), ("pack", pa.int32()), ("dictionary", pa.string())]
        + [(column, pa.list_(pa.int64())) for column in ("doc_ids", "offsets", "starts")]
        + [("frames", pa.binary())]
    )
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, PACKS).write.option("compression", "uncompressed").parquet(f"{path}/packs")


def _packs(spark: SparkSession, path: str) -> DataFrame:
    """The packs with `before`, the ids in all parts before theirs. There is one part per file, so
    the running sum is over as many rows as there are files."""
    packs = spark.read.schema(PACKS).parquet(f"{path}/packs")
    parts = packs.groupBy("part").agg(F.max(F.element_at("starts", -1)).alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    return packs.join(F.broadcast(parts.select("part", before.alias("before"))), "part")


def _read(spark: SparkSession, path: str, packs: DataFrame, row, schema: str) -> DataFrame:
    """`doc_id, start` and `row(ids)` for each document of `packs`."""
    name, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    dictionary = bytes(dictionary)
    if sha256(dictionary).hexdigest() != name:
        raise ValueError(f"the dictionary in {path} is damaged")

    def rows(before: list, needed: list, doc_ids: list, offsets: list, starts: list, frames: list) -> Iterator[tuple]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompress = zstandard.ZstdDecompressor(dict_data=shared).decompress
        for base, wanted, ids, at, start, data in zip(before, needed, doc_ids, offsets, starts, frames, strict=True):
            if wanted != name:
                raise ValueError(f"a pack needs dictionary {wanted}, the archive has {name}")
            for i, doc_id in enumerate(ids):
                raw = decompress(data[at[i] : at[i + 1]])
                kind = f"<u{len(raw) // (start[i + 1] - start[i])}"
                yield doc_id, base + start[i], *row(np.frombuffer(raw, kind).astype("<u4"))

    columns = packs.select("before", "dictionary", "doc_ids", "offsets", "starts", "frames")
    return map_rows(columns, rows, f"doc_id bigint, start bigint, {schema}", size=4)


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """`doc_id, start, ids` from an archive; start is the number of ids of all documents before.
    With `doc_ids`, only packs that hold one of them are decompressed."""
    packs = _packs(spark, path)
    if doc_ids is None:
        return _read(spark, path, packs, lambda ids: (ids.astype(np.int32),), "ids array<int>")
    wanted = F.array(*map(F.lit, doc_ids)).cast("array<bigint>")
    found = _read(spark, path, packs.where(F.arrays_overlap("doc_ids", wanted)), lambda ids: (ids.astype(np.int32),), "ids array<int>")
    return found.where(F.col("doc_id").isin(doc_ids))


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """`doc_id, start, n_tokens, ids_crc32` of every document in an archive; the checksum is over the
    ids as little-endian 32-bit integers."""
    return _read(spark, path, _packs(spark, path), lambda ids: (len(ids), crc32(ids.tobytes())), "n_tokens bigint, ids_crc32 bigint")
