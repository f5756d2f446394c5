"""Token ids of a corpus in compressed byte planes, with a chunk index.

Documents are encoded in ascending ``doc_id`` order and their ids written as
one long sequence. The sequence is cut into blocks of ``BLOCK`` ids; a block
is transposed, so that all lowest bytes of its ids stand together, then all
second bytes and so on, and each such plane is compressed with zstandard.

A file row (a chunk) holds the planes of its blocks and the index of its
documents: their ids and lengths, and where the chunk starts in its part. A
document never spans two chunks, so chunks are read independently. The rows
are kept as Parquet files, which any store that Spark reaches can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from legwise.llm.chunks import REMEMBERED, chunks

BLOCK = 1 << 16
#: A chunk is closed once it holds so many ids.
CHUNK = 1 << 20
END_OF_DOCUMENT = 0

FILE_ROWS = "part int, chunk int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<int>, planes array<binary>"


class _Encoder:
    """The library's tokenizer, asked once for each different chunk of text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        [self._line_end] = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._known: dict[str, bytes] = {}

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new chunks. Those of letters and digits go to the
        library as the lines of one text, as each text costs more than its ids;
        no id of theirs is that of a line end."""
        lines = [c for c in new if c.isalnum() or (c[0] in " '" and c[1:].isalnum())]
        others = list(new.difference(lines))
        for chunk, found in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self._known[chunk] = np.array(found.ids, "<u4").tobytes()
        [found] = self._tokenizer.encode_batch_fast(["".join(c + "\n" for c in lines)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = (4 * np.flatnonzero(ids == self._line_end)).tolist()
        ids = ids.tobytes()
        for chunk, begin, end in zip(lines, [0, *(e + 4 for e in ends)], ends, strict=False):
            self._known[chunk] = ids[begin:end]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, followed by the id that ends a document."""
        cut = [[t] if any(s in t for s in self._special) else chunks(t) for t in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._learn(set().union(*cut).difference(self._known))
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        return [np.frombuffer(b"".join([*map(self._known.__getitem__, own), end]), "<u4") for own in cut]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ids, lowest byte first."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = [ids[at : at + BLOCK] for at in range(0, len(ids), BLOCK)]
    return [pack(plane.tobytes()) for b in blocks for plane in np.ascontiguousarray(b, "<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    unpack = zstandard.ZstdDecompressor().decompress
    raw = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    blocks = [np.stack(raw[at : at + 4], axis=1).reshape(-1).view("<u4") for at in range(0, len(raw), 4)]
    return np.concatenate(blocks or [np.empty(0, "<u4")])


def write_ids(docs: DataFrame, path: str, definition: str, texts_at_once: int = 500) -> None:
    """Encode ``text`` of all rows and write the chunks to ``path``.

    A null text counts as empty. Rows with the same ``doc_id`` follow each
    other in the order of their texts; a null ``doc_id`` comes first.
    """
    schema = pa.schema(
        [("part", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64())]
        + [("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("planes", pa.list_(pa.binary()))]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        chunk, start, doc_ids, ids = 0, 0, [], []

        def closed() -> pa.RecordBatch:
            every = np.concatenate(ids)
            row = [part, chunk, start, len(every), doc_ids, [len(x) for x in ids], to_planes(every)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

        held = 0
        for batch in batches:
            for at in range(0, len(batch), texts_at_once):
                some = batch.slice(at, texts_at_once)
                found = encoder.encode([t or "" for t in some.column(1).to_pylist()])
                for doc_id, own in zip(some.column(0).to_pylist(), found):
                    doc_ids.append(doc_id)
                    ids.append(own)
                    held += len(own)
                    if held >= CHUNK:
                        yield closed()
                        chunk, start, doc_ids, ids, held = chunk + 1, start + held, [], [], 0
        if ids:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(pack, FILE_ROWS).write.option("compression", "uncompressed").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: ``doc_id``, ``start`` (ids before it in the
    whole corpus) and ``ids``, its little-endian unsigned 32-bit ids."""
    files = spark.read.schema(FILE_ROWS).parquet(path)
    # One row for each writing task; the parts follow each other in doc_id order.
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, doc_ids, lengths, planes = (c[row].as_py() for c in batch.columns)
                ids, ends = from_planes(planes), np.cumsum(lengths)
                begins = ends - lengths
                own = [ids[b:e].tobytes() for b, e in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(begins + first, pa.int64()), pa.array(own, pa.binary())], ["doc_id", "start", "ids"]
                )

    return (
        files.join(F.broadcast(before), "part")
        .select(F.col("start") + F.col("before"), "doc_ids", "lengths", "planes")
        .mapInArrow(unpack, "doc_id bigint, start bigint, ids binary")
    )
