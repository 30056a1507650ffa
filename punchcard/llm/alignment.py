"""Tokens of two tokenizers laid beside each other: groups that cover the same bytes.

The ends of both token sequences are merged. Merge path cuts that merging into
pieces of equal work: on each diagonal of the grid of both sequences a binary
search finds how many ends of either come first. All pieces then merge side by
side, each on its own, and number the places where both sequences end. Adding
up the numbers of the pieces before stitches a group that spans several.

Linked ids are counted in two steps: every block of texts adds up its own pairs
of ids, so only a block's different pairs are shuffled, to the pairs' totals and
back to the block.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from punchcard.llm.tables import read_table, stored
from punchcard.llm.tokens import BYTE_CHARACTERS
from punchcard.llm.words import text_buffers, text_chunks

# Merge steps of one piece.
PIECE = 64

# Bytes of text that are aligned, and whose pairs of ids are counted, together. A longer text is a block of its own.
BLOCK_BYTES = 1 << 21

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def split_diagonals(first: np.ndarray, second: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first sorted sequence are among the smallest ``diagonals`` of both; ties take the first's."""
    low, high = np.maximum(diagonals - len(second), 0), np.minimum(diagonals, len(first))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = open_.copy()
        ahead[open_] = first[middle[open_]] <= second[(diagonals - middle - 1)[open_]]
        low, high = np.where(ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    return low


def common_groups(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each token of two sequences, from their tokens' ends, which rise and finish alike."""
    total = len(first) + len(second)
    starts = np.arange(0, total, PIECE)
    i = split_diagonals(first, second, starts)
    j = starts - i
    ends_a, ends_b = np.append(first, np.iinfo(np.int64).max), np.append(second, np.iinfo(np.int64).max)
    group_a, group_b = np.zeros(len(first) + 1, np.int64), np.zeros(len(second) + 1, np.int64)
    owner_a = np.repeat(np.arange(len(starts)), np.diff(i, append=len(first)))
    owner_b = np.repeat(np.arange(len(starts)), np.diff(j, append=len(second)))
    cuts = np.zeros(len(starts), np.int64)
    for step in range(PIECE):
        if step and starts[-1] + step >= total:  # only the last piece can be shorter
            live = slice(0, len(starts) - 1)
        else:
            live = slice(0, len(starts))
        a, b = i[live], j[live]
        take_a = ends_a[a] <= ends_b[b]
        group_a[np.where(take_a, a, -1)] = cuts[live]
        group_b[np.where(take_a, -1, b)] = cuts[live]
        cuts[live] += ~take_a & (ends_a[a - 1] == ends_b[b]) & (a > 0)
        i[live] += take_a
        j[live] += ~take_a
    before = np.cumsum(cuts) - cuts
    return group_a[:-1] + before[owner_a], group_b[:-1] + before[owner_b]


ALIGNED_SCHEMA = """
doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string,
block long, places array<int>, times array<long>, pairs array<long>, documents array<long>
"""
LINKED_SCHEMA = """
doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string
"""


class ByteVocabulary:
    """A byte-level vocabulary: ids of a text with a space before it, and each id's bytes."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        special = {token["content"] for token in found["added_tokens"]}
        back = {character: byte for byte, character in BYTE_CHARACTERS.items()}
        ranks = {
            bytes(back.get(ord(c), ord(c)) for c in token): number
            for token, number in found["model"]["vocab"].items()
            if token not in special
        }
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = TokenBytes({number: token for token, number in ranks.items()})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceVocabulary:
    """A vocabulary of pieces, which puts a space before a text by itself."""

    def __init__(self, path: str) -> None:
        self.processor = SentencePieceProcessor(model_file=path)
        pieces = {}
        for number in range(self.processor.vocab_size()):
            piece = self.processor.id_to_piece(number)
            pieces[number] = bytes([int(piece[3:5], 16)]) if self.processor.is_byte(number) else piece.replace("▁", " ").encode()
        self.bytes = TokenBytes(pieces)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class TokenBytes:
    """The bytes of all tokens of a vocabulary, one after another."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        listed = [tokens.get(number, b"") for number in range(max(tokens) + 1)]
        self.data = np.frombuffer(b"".join(listed), np.uint8)
        self.sizes = np.array([len(token) for token in listed])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the tokens one after another, and each token's end."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[ids] - ends + sizes, sizes)], ends


@lru_cache(maxsize=2)
def vocabularies(path_a: str, path_b: str) -> tuple[ByteVocabulary, PieceVocabulary]:
    """The worker's own instances, which later tasks use again."""
    return ByteVocabulary(path_a), PieceVocabulary(path_b)


def bounds_of(sizes: list[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def matching_ids(texts: list[str], a: ByteVocabulary, b: PieceVocabulary) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, their ends in bytes and each text's bounds, by either vocabulary; none where the bytes are not the text's."""
    found = []
    for vocabulary in (a, b):
        ids = vocabulary.encode(texts)
        bounds = bounds_of([len(i) for i in ids])
        ids = np.concatenate([np.zeros(0, np.int64), *[np.array(i, np.int64) for i in ids]])
        data, ends = vocabulary.bytes.joined(ids)
        found.append((ids, bounds, np.append(0, ends)[bounds], data.tobytes()))
    (_, _, at_a, data_a), (_, _, at_b, data_b) = found
    same = np.array([
        t != "" and data_a[at_a[k] : at_a[k + 1]] == data_b[at_b[k] : at_b[k + 1]] == b" " + t.encode() for k, t in enumerate(texts)
    ], bool)
    kept = []
    for vocabulary, (ids, bounds, *_) in zip((a, b), found, strict=True):
        sizes = np.diff(bounds)
        ids = ids[np.repeat(same, sizes)]
        kept.append((ids, np.cumsum(vocabulary.bytes.sizes[ids]), bounds_of(sizes * same)))
    return kept


@lru_cache(maxsize=4)
def written_numbers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of all numbers of so many bits, right-aligned before a free place, and which places are used."""
    numbers = np.arange(1 << bits)[:, None]
    powers = 10 ** np.arange(len(str(numbers[-1, 0])) - 1, -1, -1)
    digits = np.pad(numbers // powers % 10 + ord("0"), ((0, 0), (0, 1))).astype(np.uint8)
    return digits, np.pad((numbers >= powers) | (powers == 1), ((0, 0), (0, 1)), constant_values=True)


def written_groups(ids_a: np.ndarray, group_a: np.ndarray, ids_b: np.ndarray, group_b: np.ndarray, texts: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2`` for each text, whose first groups and the end are ``texts``."""
    groups = np.arange(texts[-1] + 1)
    first_a, first_b = np.searchsorted(group_a, groups), np.searchsorted(group_b, groups)
    place_a = np.arange(len(ids_a)) + first_b[group_a]
    place_b = np.arange(len(ids_b)) + first_a[group_b + 1]
    ids = np.zeros(len(ids_a) + len(ids_b), np.int64)
    ids[place_a], ids[place_b] = ids_a, ids_b
    after = np.full(len(ids), ord(","), np.uint8)
    ends = (first_a + first_b)[1:] - 1
    after[ends] = ord(";")
    after[ends - np.diff(first_b)] = ord("|")
    last = ends[texts[1:][np.diff(texts) > 0] - 1]
    digits, used = written_numbers(int(ids.max(initial=0)).bit_length())
    text, shown = digits[ids], used[ids]
    text[:, -1] = after
    shown[last, -1] = False
    sizes = bounds_of(shown.sum(axis=1))
    bounds = sizes[(first_a + first_b)[texts]]
    return pa.LargeStringArray.from_buffers(len(texts) - 1, pa.py_buffer(bounds), pa.py_buffer(text[shown])).cast(pa.string())


def distinct_in_groups(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group: group, id and how often."""
    found, times = np.unique(groups << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


def align_batches(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    """Alignment of each document (columns doc_id, text) and its links, numbered within its block."""
    a, b = vocabularies(path_a, path_b)
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "")
        for row, end in text_chunks(text_buffers(texts)[0], BLOCK_BYTES):
            n, block = end - row, block + 1
            (ids_a, ends_a, bounds_a), (ids_b, ends_b, bounds_b) = matching_ids(texts[row:end].to_pylist(), a, b)
            group_a, group_b = common_groups(ends_a, ends_b)
            total = int(group_a[-1]) + 1 if len(group_a) else 0
            groups = np.append(group_a, total)[bounds_a]
            # All links of a group are the different ids of one side times those of the other.
            of_a, linked_a, times_a = distinct_in_groups(ids_a, group_a)
            of_b, linked_b, times_b = distinct_in_groups(ids_b, group_b)
            first, many = np.searchsorted(of_b, of_a), np.bincount(of_b, minlength=total)[of_a]
            left = np.repeat(np.arange(len(of_a)), many)
            right = np.arange(len(left)) + np.repeat(first - np.cumsum(many) + many, many)
            pair, pairs = pd.factorize(linked_a[left] << 32 | linked_b[right])
            text = np.searchsorted(groups, of_a[left], "right") - 1
            link, slot = np.unique(text * max(len(pairs), 1) + pair, return_inverse=True)
            times = np.bincount(slot, times_a[left] * times_b[right], len(link)).astype(np.int64)
            text, place = np.divmod(link, max(len(pairs), 1))
            links = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
            # The block's first row lists its pairs and how many of its documents have them.
            once = pa.array(np.where(np.arange(n + 1) > 0, len(pairs), 0).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[row:end],
                    pa.array(np.diff(bounds_a)),
                    pa.array(np.diff(bounds_b)),
                    pa.array(np.diff(groups)),
                    pa.array(np.diff(bounds_of(times)[links])),
                    written_groups(ids_a, group_a, ids_b, group_b, groups),
                    pa.array(np.full(n, block)),
                    pa.ListArray.from_arrays(links, pa.array(place.astype(np.int32))),
                    pa.ListArray.from_arrays(links, pa.array(times)),
                    pa.ListArray.from_arrays(once, pa.array(pairs)),
                    pa.ListArray.from_arrays(once, pa.array(np.bincount(place, minlength=len(pairs)))),
                ],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "places", "times", "pairs", "documents"],
            )


def aligned_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Tokens of a byte-level (a) and a piece vocabulary (b) in groups that cover the same bytes.

    Needs ``doc_id`` and ``text``; other columns are ignored. Both vocabularies
    encode a text with a space before it; strings of special tokens are plain
    text. Returns one row per input row: doc_id, the numbers n_a and n_b of
    tokens, n_groups and n_links (pairs of an a and a b token of one group), and
    groups (``a1,a2|b1;a3|b2,b3``). Null and empty texts, and texts whose tokens
    do not give back their bytes, have no tokens: zeros and an empty string.
    Rows that share a doc_id, or have none, are each aligned alone.

    The further columns are for :func:`link_counts`: rows with one ``block``
    were aligned together, its first row lists its ``pairs`` of linked ids (a's
    above the lower 32 bits, b's in them) and how many ``documents`` have them,
    and each row has the ``places`` of its own pairs in that list and how many
    ``times`` it links them.
    """
    return docs.select("doc_id", "text").mapInArrow(lambda batches: align_batches(batches, path_a, path_b), ALIGNED_SCHEMA)


def rated_links(documents: pa.Table, pairs: pa.Table) -> pa.Table:
    """Sums over the links of a block's documents, given the corpus-wide counts of its pairs."""
    order = np.argsort(pairs["place"].to_numpy())
    count, best = pairs["count"].to_numpy()[order], pairs["best"].to_numpy()[order]
    places, times = documents["places"].combine_chunks(), documents["times"].combine_chunks().flatten().to_numpy()
    bounds = bounds_of(pc.list_value_length(places).to_numpy())
    place = places.flatten().to_numpy()
    sums = [bounds_of(times * part[place])[bounds] for part in (best, count)] if len(count) else [np.zeros(len(bounds), np.int64)] * 2
    columns = {"n_best": pa.array(np.diff(sums[0])), "count_sum": pa.array(np.diff(sums[1]))}
    names = [field.split()[0] for field in LINKED_SCHEMA.split(",")]
    return pa.table([columns.get(name, documents[name] if name in documents.column_names else None) for name in names], names=names)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How well each document's links agree with all others'.

    ``aligned`` is a stored result of :func:`aligned_tokens` with a digest of
    the groups, ``groups_sha256``, for the groups. A pair of ids counts the
    documents that link it. Adds n_best (links whose pair has the highest count
    of its a id, ties included) and count_sum (their counts added up).
    """
    listed = aligned.filter("size(pairs) > 0").select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "found"))
    counts = listed.groupBy(F.col("found.pairs").alias("pair")).agg(F.sum("found.documents").alias("count"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(of_a)).cast("long"))
    back = listed.select("of_block", "place", F.col("found.pairs").alias("pair")).join(counts, "pair").drop("pair")
    rows = aligned.drop("pairs", "documents")
    return rows.groupBy("block").cogroup(back.groupBy("of_block")).applyInArrow(rated_links, LINKED_SCHEMA)


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document's tokens, with the vocabularies in the folder ``tokenizers`` or TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(
        read_table(spark, folder, "documents"), os.path.join(tokenizers, BYTE_VOCABULARY), os.path.join(tokenizers, PIECE_VOCABULARY)
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return link_counts(stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignments"))
