"""Packing encoded documents into training sequences, similar documents next to each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.encoding import text_encoder
from restock.llm.storage import stored
from restock.llm.wordhash import U64, mix

DIMENSIONS = 3
#: Bits of each coordinate on the curve.
BITS = 10
_ENCODED = 512
_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each point (rows of integer coordinates below 2**bits) on a Hilbert curve.

    From the top bit down, each level of cubes is turned into the frame of its parent cube;
    a Gray code then gives the order of the cubes along the curve.
    """
    x = points.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            flip = (x[axis] >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(flip, below, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


def _directions(n_vocab: int) -> np.ndarray:
    """A fixed random direction of -1 to 1 in each dimension for every token id."""
    seeds = np.arange(n_vocab * DIMENSIONS, dtype=U64) * U64(0x9E3779B97F4A7C15) + U64(7)
    return (mix(seeds) / 2.0**63 - 1).reshape(n_vocab, DIMENSIONS)


def encode_on_curve(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id, ids (token ids with `end_id` last, as little-endian bytes) and place on the curve.

    A document's hashed token counts are projected to a point: the mean of its tokens'
    random directions.  Documents of like wording, and so of one language, lie close.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        kind = _id_type(encoder.n_vocab)
        directions = _directions(encoder.n_vocab)
        for whole in batches:
            for begin in range(0, len(whole), _ENCODED):
                batch = whole.slice(begin, _ENCODED)
                ids = [np.append(encoder.encode(t.as_py()), end_id).astype(kind) for t in batch["text"]]
                means = np.array([directions[i].mean(axis=0) for i in ids])
                points = np.clip((means + 0.25) * 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(hilbert_key(points))],
                    ["doc_id", "ids", "place"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, place long")


def _id_type(n_vocab: int) -> str:
    return "<u2" if n_vocab <= 1 << 16 else "<u4"


class _Packer:
    """Fills sequences of `length` tokens with the documents of one partition, in order."""

    def __init__(self, part: int, length: int):
        self.length, self.next_id = length, part << 32
        self.waiting: list[tuple] = []
        self.filled = 0
        self.done: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            piece = ids[start : start + self.length - self.filled]
            self.waiting.append((doc_id, start, piece, len(ids)))
            start += len(piece)
            self.filled += len(piece)
            if self.filled == self.length:
                self._close(self.length)

    def _close(self, size: int) -> None:
        """Make a sequence of the first `size` waiting tokens."""
        offset, rest = 0, []
        for doc_id, start, ids, total in self.waiting:
            taken = ids[: size - offset]
            if len(taken):
                self.done.append((doc_id, start, len(taken), taken.astype("<u4").tobytes(), total, self.next_id, offset))
                offset += len(taken)
            if len(taken) < len(ids):
                rest.append((doc_id, start + len(taken), ids[len(taken) :], total))
        self.waiting, self.filled = rest, self.filled - size
        self.next_id += 1

    def finish(self) -> None:
        """The last tokens go to sequences whose lengths are powers of two, which need no padding."""
        while self.filled:
            self._close(1 << (self.filled.bit_length() - 1))

    def take(self) -> list[tuple]:
        done, self.done = self.done, []
        return done


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of `length` tokens, in the order of a Hilbert curve.

    One row per piece of a document: doc_id, start (its tokens before the piece), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset within the
    sequence.  Documents are cut wherever a sequence ends, so all sequences are full, but
    for the last few of each partition: these have lengths of powers of two.

    A null or empty text is the end token alone.  Each row is packed as a document of its
    own, also where a doc_id repeats; an empty table gives an empty result.
    """
    encoded = stored(encode_on_curve(docs, tokenizer_path, end_id))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer = _Packer(TaskContext.get().partitionId(), length)
        id_type = _id_type(text_encoder(tokenizer_path).n_vocab)

        def rows() -> pa.RecordBatch:
            columns = zip(*packer.take(), strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES)

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                packer.add(doc_id, np.frombuffer(ids.as_py(), dtype=id_type))
                if len(packer.done) >= 1000:
                    yield rows()
        packer.finish()
        if packer.done:
            yield rows()

    # Equal documents share a place on the curve; with doc_id in the range they can be split.
    return (encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "ids")
            .mapInArrow(pack, "doc_id long, start long, length long, ids binary, "
                              "doc_tokens long, sequence_id long, offset long"))
