"""SentencePiece encoding that keeps the place of every piece in the original text.

A SentencePiece model first normalises the text with a compiled character map: at each position the
longest matching key is replaced by its value. Recording where every normalised byte came from
projects each piece back to a span of bytes of the original. The map is a double-array trie followed
by the values; it is read here, while encoding and decoding are the library's.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from learnlytics.llm.common import map_rows

SPACE = "▁".encode()


class CharacterMap:
    """Longest-prefix replacement by a compiled character map."""

    def __init__(self, compiled: bytes):
        self.units, self.values = (), b""
        if compiled:
            size = struct.unpack_from("<I", compiled)[0]
            self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4)
            self.values = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that starts at `at`."""
        if not self.units:
            return None
        found, node = None, self._child(0)
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._child_offset(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.values[start : self.values.index(b"\0", start)]
        return found

    def _child(self, node: int) -> int:
        return node ^ self._child_offset(self.units[node])

    @staticmethod
    def _child_offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)

    def chunks(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """The text as (start, end, replacement): keys of the map, or single characters."""
        at = 0
        while at < len(text):
            found = self.longest(text, at)
            if found is None:
                lead = text[at]
                size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = size, text[at : at + size]
            yield at, at + found[0], found[1]
            at += found[0]


class PieceEncoder:
    """Ids and byte spans of texts under one model (the bytes of a .model file)."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.end = self.model.eos_id()
        unknown, byte = 2, 6  # kinds of pieces
        kinds = [piece.type for piece in proto.pieces]
        texts = [piece.piece for piece in proto.pieces]
        self.unknown = np.array([kind == unknown for kind in kinds])
        #: Bytes of normalised text that each piece stands for.
        self.lengths = np.array([1 if kind == byte else len(text.encode()) for kind, text in zip(kinds, texts, strict=True)], np.int64)
        #: The same in the original where nothing but spaces is replaced.
        self.plain_lengths = np.array(
            [1 if kind == byte else len(text.replace("▁", " ").encode()) for kind, text in zip(kinds, texts, strict=True)], np.int64
        )
        plain = not self.rules.precompiled_charsmap and not self.rules.remove_extra_whitespaces
        self.plain = plain and self.rules.add_dummy_prefix and byte in kinds  # with bytes, no piece is unknown

    def ids(self, text: str) -> np.ndarray:
        """The library's ids, and the end id."""
        return np.array([*self.model.encode(text), self.end], "<u4")

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end, in bytes of the original text, of each of `ids`. The end id has an empty
        span at the end of the text; a space that only the model adds has an empty one."""
        size = len(text.encode())
        if self.plain and text and "▁" not in text:
            ends = np.cumsum(self.plain_lengths[ids[:-1]]) - 1
        else:
            ends = self._aligned(text)[np.cumsum(self._normalised_lengths(text, ids[:-1]))]
        ends = np.append(ends, size)
        return np.concatenate([[0], ends[:-1]]), ends

    def _normalised_lengths(self, text: str, ids: np.ndarray) -> np.ndarray:
        if not self.unknown[ids].any():
            return self.lengths[ids]
        return np.array([len(piece.encode()) for piece in self.model.encode(text, out_type=str)], np.int64)

    def _aligned(self, text: str) -> np.ndarray:
        """For each number of normalised bytes, the number of original bytes they stand for."""
        rules, chunks = self.rules, list(self.map.chunks(text.encode()))
        if rules.remove_extra_whitespaces:
            while chunks and not chunks[0][2].strip(b" "):
                chunks.pop(0)
        at = [chunks[0][0] if chunks else 0]
        if chunks and rules.add_dummy_prefix:
            at += [at[0]] * (len(SPACE) if rules.escape_whitespaces else 1)
        after_space = rules.remove_extra_whitespaces
        for start, end, value in chunks:
            if after_space:
                value = value.lstrip(b" ")
            if value:
                after_space = rules.remove_extra_whitespaces and value.endswith(b" ")
                if rules.escape_whitespaces:
                    value = value.replace(b" ", SPACE)
                at += [start] * (len(value) - 1) + [end]
            else:
                at[-1] = end
        return np.array(at, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes, read where the job starts and sent along with it. The default is
    piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _per_text(docs: DataFrame, model: bytes, row: Callable, schema: str) -> DataFrame:
    def rows(doc_ids: list, texts: list) -> Iterator[tuple]:
        if "encoder" not in held:
            held["encoder"] = PieceEncoder(model)
        for doc_id, text in zip(doc_ids, texts, strict=True):
            yield doc_id, *row(held["encoder"], text or "")

    held: dict = {}
    return map_rows(docs.select("doc_id", "text"), rows, schema)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """`doc_id, ids, starts, ends` for each row of `docs`: the ids with the end id, and the bytes of
    the original text that each stands for. A null text is empty and has the end id only."""

    def row(encoder: PieceEncoder, text: str) -> tuple:
        ids = encoder.ids(text)
        return ids.astype(np.int32), *encoder.spans(text, ids)

    return _per_text(docs, model, row, "doc_id bigint, ids array<int>, starts array<bigint>, ends array<bigint>")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """`doc_id, n_tokens, ids_sha256, decoded_sha256, n_bytes`: what `encode_documents` finds, and the
    text decoded from it, in digests. n_bytes is the length that the spans cover together."""

    def row(encoder: PieceEncoder, text: str) -> tuple:
        ids = encoder.ids(text)
        starts, ends = encoder.spans(text, ids)
        listed = ids.tolist()
        decimal = " ".join(map(str, listed)).encode()
        decoded = encoder.model.decode(listed).encode()
        return len(listed), sha256(decimal).hexdigest(), sha256(decoded).hexdigest(), int((ends - starts).sum())

    return _per_text(docs, model, row, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string, n_bytes bigint")
