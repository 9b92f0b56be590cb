"""Pack tokenised documents into training sequences of equal length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.frames import DOCUMENTS
from rodovia.llm.tokens import token_ids, tokenizer_file
from rodovia.llm.words import portions
from rodovia.sources.tables import load_table

LENGTH = 2048
OPEN_WINDOWS = 32
END_OF_TEXT = 1
SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
)


class Packer:
    """Packs pieces online with a fixed number of open windows.

    A piece goes into the window that it fills best. If it fits none, the fullest window is
    filled up with the piece's beginning and emitted, and the rest is placed in turn. At the
    end, the fuller windows are filled up with the emptier ones' pieces, and what is left is
    cut into sequences whose lengths are powers of two. So no sequence needs padding.
    """

    def __init__(self, length: int = LENGTH, open_windows: int = OPEN_WINDOWS):
        self.length, self.open_windows = length, open_windows
        self.windows: list[list[tuple]] = []  # pieces (document, start, end) of each open window
        self.free: list[int] = []

    def _emit(self, at: int) -> list[tuple]:
        self.free.pop(at)
        return self.windows.pop(at)

    def add(self, doc, start: int, end: int) -> Iterator[list[tuple]]:
        """Place tokens ``start`` to ``end`` of ``doc``; gives the sequences that this completes."""
        while end - start >= self.length:
            yield [(doc, start, start + self.length)]
            start += self.length
        while start < end:
            size = end - start
            best = min((f, i) for i, f in enumerate([*self.free, self.length]) if f >= size)[1]
            if best == len(self.free):
                if len(self.free) == self.open_windows:
                    fullest = self.free.index(min(self.free))
                    cut = start + self.free[fullest]
                    self.windows[fullest].append((doc, start, cut))
                    start = cut
                    yield self._emit(fullest)
                    continue
                self.windows.append([])
                self.free.append(self.length)
            self.windows[best].append((doc, start, end))
            self.free[best] -= size
            if not self.free[best]:
                yield self._emit(best)
            return

    def finish(self) -> Iterator[list[tuple]]:
        """The sequences that the open windows make together."""
        order = sorted(range(len(self.free)), key=self.free.__getitem__)
        left = [piece for i in order for piece in self.windows[i]]
        total = sum(end - start for _, start, end in left)
        self.windows, self.free = [], []
        sequence, room = [], self._room(total)
        for doc, start, end in left:
            while start < end:
                cut = min(end, start + room)
                sequence.append((doc, start, cut))
                total, room, start = total - (cut - start), room - (cut - start), cut
                if not room:
                    yield sequence
                    sequence, room = [], self._room(total)

    def _room(self, total: int) -> int:
        return self.length if total >= self.length else 1 << max(0, total.bit_length() - 1)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, open_windows: int = OPEN_WINDOWS
) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text), packed into sequences of ``length`` tokens.

    A document's tokens are its text's ids, then the id 1; a null text counts as empty. Each
    row is a piece: doc_id, start (the document's tokens before it), length, ids (little-endian
    32-bit integers), doc_tokens (tokens of the whole document), sequence_id and offset in that
    sequence. Each partition is packed on its own in the order of its rows, in bounded memory
    and without a shuffle, so that a lost one is made again alike. Of each partition's last
    tokens, fewer than ``length`` go into shorter sequences, whose lengths are powers of two.
    Rows with equal ids are packed one by one. ``tokenizer`` is a file of ranks.
    """
    path = tokenizer_file(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, made = Packer(length, open_windows), TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def keep(sequences: Iterator[list[tuple]]) -> None:
            nonlocal made
            for sequence in sequences:
                offset = 0
                for (doc_id, ids), start, end in sequence:
                    rows.append((doc_id, start, end - start, ids[start:end].tobytes(), len(ids), made, offset))
                    offset += end - start
                made += 1

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 7
            rows.clear()
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
            names = [part.split()[0] for part in SCHEMA.split(", ")]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            names = iter(batch["doc_id"].to_pylist())
            for part in portions(batch["text"], 1 << 22):  # more words repeat in larger ones
                ids, first = token_ids(part, path)
                for a, b, doc_id in zip(first[:-1].tolist(), first[1:].tolist(), names):
                    own = np.append(ids[a:b], np.uint32(END_OF_TEXT)).astype("<u4")
                    keep(packer.add((doc_id, own), 0, len(own)))
                yield flush()
        keep(packer.finish())
        yield flush()

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"]).mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in its sequence, with a checksum of its ids."""
    return pack_documents(load_table(spark, data_dir, DOCUMENTS)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
