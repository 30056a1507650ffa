"""Packing documents into token sequences of a fixed length with as few sequences as possible.

Each task tokenizes its documents and packs them as they come, so nothing is
shuffled and only the last sequence of a task can stay part-empty.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchcard.llm.tables import read_table
from punchcard.llm.tokens import token_ids
from punchcard.llm.words import text_buffers, text_chunks

SEQUENCE_TOKENS = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
# Text tokenized, tokens packed and tokens returned at a time, which bound a task's memory.
TEXT_BYTES = 8 << 20
BUFFER_TOKENS = 16 << 20
BATCH_TOKENS = 1 << 20
# A waiting piece takes as much memory beside its ids as so many tokens.
PIECE_TOKENS = 64
# A search ends with its best packing so far after looking at so many fillings
# for one sequence, or after placing so many lengths in trial packings.
FILLING_STEPS = 2000
TRIAL_LENGTHS = 300_000

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length goes to the fullest sequence that still has room."""
    rooms: dict[int, list[list[int]]] = {}
    open_rooms = 0  # bit r is set while some sequence has room r
    bins = []
    for length in sorted(lengths, reverse=True):
        if fitting := open_rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(length)
        rooms.setdefault(room - length, []).append(chosen)
        open_rooms |= 1 << room - length
    return bins


def fillings(counts: Counter, room: int, waste: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` that leave at most ``waste``, fullest first.

    A filling is dominated when another length fits on top of it, or when one of
    its lengths could give way to a larger unused one.
    """
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    found: list[tuple[int, ...]] = []
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    steps = 0
    while stack and steps < FILLING_STEPS:
        steps += 1
        at, left, taken = stack.pop()
        used = Counter(taken)
        free = [s for s in sizes if used[s] < counts[s]]
        if left <= waste and not any(s <= left for s in free[-1:]):
            if not any(t < s <= t + left for t in used for s in free):
                found.append(taken)
                if not left:
                    break
        for i in range(len(sizes) - 1, at - 1, -1):
            if sizes[i] <= left and used[sizes[i]] < counts[sizes[i]]:
                stack.append((i, left - sizes[i], (*taken, sizes[i])))
    return sorted(found, key=sum, reverse=True)


def complete_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack ``lengths`` into as few sequences of ``capacity`` as the search finds.

    Branch and bound: a branch fills one sequence around the largest length
    left. It is cut once its sequences waste more than any packing better than
    the best-fit one may waste, and ends in a best-fit packing of the rest.
    """
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    fewest = -(-total // capacity)
    stack = [(Counter(lengths), [], 0)]
    tried = 0
    while stack and len(best) > fewest and tried < TRIAL_LENGTHS:
        counts, bins, wasted = stack.pop()
        allowed = (len(best) - 1) * capacity - total - wasted
        if allowed < 0:
            continue
        if not +counts:
            best = bins
            continue
        rest = best_fit(list(counts.elements()), capacity)
        tried += counts.total()
        if len(bins) + len(rest) < len(best):
            best = bins + rest
        largest = max(+counts)
        counts = counts - Counter([largest])
        for filling in reversed(fillings(counts, capacity - largest, allowed)):
            left = capacity - largest - sum(filling)
            stack.append((counts - Counter(filling), [*bins, [largest, *filling]], wasted + left))
    return best


class Packer:
    """Collects pieces and gives them places in sequences, buffer by buffer."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.next_sequence = capacity, first_sequence
        self.pieces: list[tuple] = []
        self.tokens = 0

    def full(self) -> bool:
        return self.tokens + PIECE_TOKENS * len(self.pieces) >= BUFFER_TOKENS

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        for piece, start in enumerate(range(0, len(ids), self.capacity)):
            part = ids[start : start + self.capacity]
            self.pieces.append((doc_id, piece, start, len(part), part.tobytes()))
        self.tokens += len(ids)

    def packed(self, last: bool) -> Iterator[pa.RecordBatch]:
        """Places for the collected pieces; the emptiest sequence waits for the next buffer unless ``last``."""
        waiting: dict[int, list[tuple]] = {}
        for piece in self.pieces:
            waiting.setdefault(piece[3], []).append(piece)
        bins = complete_bins([p[3] for p in self.pieces], self.capacity)
        self.pieces, self.tokens = [], 0
        if not last and bins:
            emptiest = min(range(len(bins)), key=lambda i: sum(bins[i]))
            self.pieces = [waiting[length].pop() for length in bins.pop(emptiest)]
            self.tokens = sum(p[3] for p in self.pieces)
        rows, tokens = [], 0
        for lengths in bins:
            offset = 0
            for length in lengths:
                rows.append((*waiting[length].pop(), self.next_sequence, offset))
                offset += length
            self.next_sequence += 1
            tokens += offset
            if tokens >= BATCH_TOKENS:
                yield placed(rows)
                rows, tokens = [], 0
        if rows:
            yield placed(rows)


def placed(rows: list[tuple]) -> pa.RecordBatch:
    """Pieces with their places as a batch of PIECE_SCHEMA."""
    kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(list(c), kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
        ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into pieces of token ids and place them in sequences without gaps.

    Needs ``doc_id`` and ``text``; other columns are ignored. ``vocabulary`` is
    the path of a ``tokenizers`` file that every executor can read. A document
    is its text's ids and END_ID; null and empty texts are END_ID alone. Only
    documents longer than ``capacity`` are cut, into pieces of that length and
    a last, shorter one. Returns one row per piece: doc_id, piece (from 0),
    start, length, ids (little-endian unsigned 32-bit), sequence_id, offset.
    Rows are packed one by one, also when they repeat or have no doc_id. An
    empty table gives an empty result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = token_ids(vocabulary)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in batches:
            texts = batch.column(1).fill_null("")
            doc_ids = batch.column(0).to_pylist()
            offsets, _ = text_buffers(texts)
            for start, end in text_chunks(offsets, TEXT_BYTES):
                for doc_id, ids in zip(doc_ids[start:end], tokenizer.column(texts.slice(start, end - start)), strict=True):
                    packer.add(doc_id, np.append(ids, np.uint32(END_ID)))
                if packer.full():
                    yield from packer.packed(last=False)
        yield from packer.packed(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def packed_document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all pieces of the whole ``documents`` table, with a checksum of each piece's ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
