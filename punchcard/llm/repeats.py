"""Periodic runs of words, found on a Re-Pair grammar of the texts.

Re-Pair replaces the most frequent pair of neighbouring symbols by a new one,
over and over. Here every round replaces, in all texts of a chunk at once, each
pair that is more frequent than the pairs it overlaps. What stays without a
repeated pair is joined two by two until a text is one symbol. A symbol stands
for a stretch of words, so a stretch that occurs in many places, or in many
copies of a text, is looked at once.

Every run lies across the boundary between the two halves of some symbol. Such
runs are looked for in one occurrence of each symbol and carried to all others.
A run that a symbol holds only in part lies across the boundary of a symbol
further up as well, so of the stretches with one period the largest remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchcard.llm.words import SPACES, mix, text_buffers, text_chunks, word_hashes

# A run repeats its period at least this often and has at least so many words.
MIN_REPEATS = 4
MIN_WORDS = 6
# Boundary and period combinations looked at together.
BLOCK = 1 << 20

# Stretches are compared by two sums modulo primes below 2**31, which, unlike sums modulo 2**64, no text can defeat.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 747796405)

RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"

_is_space = np.zeros(256, bool)
_is_space[list(SPACES)] = True


@lru_cache(maxsize=4)
def _prime_powers(size: int, which: int) -> np.ndarray:
    found = np.ones(1, np.int64)
    while len(found) < size:
        found = np.concatenate([found, found * pow(BASES[which], len(found), PRIMES[which]) % PRIMES[which]])
    return found


class Stretches:
    """Comparison of stretches of a word sequence in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        size = 1 << max(16, len(words).bit_length())
        self.powers = [_prime_powers(size, k) for k in range(2)]
        self.sums = [
            np.concatenate([[0], np.cumsum((words % np.uint64(p)).astype(np.int64) * power[: len(words)] % p) % p])
            for p, power in zip(PRIMES, self.powers, strict=True)
        ]

    def same(self, first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``first`` equal those from ``second``, which lies behind it."""
        equal = np.ones(len(first), bool)
        for p, power, sums in zip(PRIMES, self.powers, self.sums, strict=True):
            a = (sums[first + length] - sums[first]) % p * power[second - first] % p
            equal &= a == (sums[second + length] - sums[second]) % p
        return equal

    def common(self, first: np.ndarray, second: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``first`` and ``second`` on are equal, or, with ``back``, before them; at most ``limit``."""
        found = np.zeros(len(first), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step := step >> 1:
            longer = found + step
            rows = np.flatnonzero(longer <= limit)
            shift = longer[rows] if back else 0
            rows = rows[self.same(first[rows] - shift, second[rows] - shift, longer[rows])]
            found[rows] += step
        return found


def join_neighbours(symbols: tuple[np.ndarray, ...], at: np.ndarray, pair: np.ndarray, found: list) -> np.ndarray:
    """Put ``pair`` for the symbols at ``at`` and behind them, in place; returns which symbols stay.

    Symbols of ``MIN_WORDS`` words or more are added to ``found``.
    """
    name, start, length = symbols
    total = length[at] + length[at + 1]
    long = total >= MIN_WORDS
    found.append((pair[long], start[at][long], length[at][long], total[long]))
    name[at], length[at] = pair, total
    stay = np.ones(len(name), bool)
    stay[at + 1] = False
    return stay


def grammar(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All symbols of the texts' grammar that stand for ``MIN_WORDS`` words or more, once per occurrence.

    Returns their names, first words, and the numbers of words in their left
    half and in all. A symbol's name follows from its halves, so equal symbols
    of different rounds and texts have one name.
    """
    found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    name, start, length = words.copy(), np.arange(len(words)), np.ones(len(words), np.int64)
    open_ = np.ones(len(words), bool)  # whether the pair with the next symbol may still be repeated
    open_[bounds[1:][bounds[1:] > 0] - 1] = False
    settled = []
    while open_.any():
        at = np.flatnonzero(open_)
        pair = mix(name[at] * np.uint64(3) + mix(name[at + 1]))
        code, names = pd.factorize(pair)
        count = np.bincount(code, minlength=len(names))[code]
        # Ties go to the pair seen first, so that no two pairs are equally frequent.
        order = np.zeros(len(name) + 1, np.int64)
        order[at] = np.where(count > 1, count * len(names) + len(names) - code, 0)
        # A pair that is not repeated now never will be, so both symbols are done with each other.
        open_ = order[:-1] > 0
        ahead = open_[at] & (order[at] >= order[at - 1]) & (order[at] >= order[at + 1])
        at, pair = at[ahead], pair[ahead]
        # Equal neighbours overlap: every other one is taken.
        place = np.arange(len(at))
        place -= np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, place, 0))
        at, pair = at[place % 2 == 0], pair[place % 2 == 0]
        open_[at] = open_[at + 1]
        stay = join_neighbours((name, start, length), at, pair, found)
        name, start, length, open_ = name[stay], start[stay], length[stay], open_[stay]
        done = ~open_
        done[1:] &= ~open_[:-1]
        settled.append((name[done], start[done], length[done]))
        name, start, length, open_ = name[~done], start[~done], length[~done], open_[~done]
    name, start, length = (np.concatenate(part) for part in zip((name, start, length), *settled, strict=True))
    order = np.argsort(start)
    name, start, length = name[order], start[order], length[order]
    while len(name):
        text = np.searchsorted(bounds, start, "right")
        first = np.searchsorted(text, text)
        at = np.flatnonzero((text[1:] == text[:-1]) & ((np.arange(len(text)) - first)[:-1] % 2 == 0))
        if not len(at):
            break
        stay = join_neighbours((name, start, length), at, mix(name[at] * np.uint64(3) + mix(name[at + 1])), found)
        name, start, length = name[stay], start[stay], length[stay]
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def crossing_runs(
    words: np.ndarray, start: np.ndarray, left: np.ndarray, total: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs across the boundary between the halves of each given stretch, as far as they lie in it.

    Returns the stretch's number, first and one past the last word, and period.
    """
    stretches = Stretches(words)
    periods = np.cumsum(total // MIN_REPEATS)
    found = []
    for first in range(0, int(periods[-1]) if len(periods) else 0, BLOCK):
        k = np.arange(first, min(first + BLOCK, int(periods[-1])))
        item = np.searchsorted(periods, k, "right")
        q = periods[item] - k
        low, high, middle = start[item], (start + total)[item], (start + left)[item]
        # A run across the boundary repeats the word there one period before or behind.
        for at in (middle - q, middle - 1):
            fits = np.flatnonzero((at >= low) & (at + q < high))
            fits = fits[words[at[fits]] == words[at[fits] + q[fits]]]
            i, p, a, lo, hi = item[fits], q[fits], at[fits], low[fits], high[fits]
            # At least a whole period on one side of that word repeats, too.
            ahead, behind = a + 2 * p <= hi, a - p + 1 >= lo
            ahead[ahead] = stretches.same(a[ahead], (a + p)[ahead], p[ahead])
            behind &= ~ahead
            behind[behind] = stretches.same((a - p + 1)[behind], (a + 1)[behind], p[behind])
            rows = ahead | behind
            i, p, a, lo, hi = i[rows], p[rows], a[rows], lo[rows], hi[rows]
            begin = a - stretches.common(a, a + p, a - lo, back=True)
            end = a + p + stretches.common(a, a + p, hi - a - p)
            rows = end - begin >= np.maximum(MIN_WORDS, MIN_REPEATS * p)
            found.append((i[rows], begin[rows], end[rows], p[rows]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    item, begin, end, q = (np.concatenate(part) for part in zip(*found, strict=True))
    return smallest_periods(item, begin, end, q)


def smallest_periods(item: np.ndarray, begin: np.ndarray, end: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each (item, begin, end) once, with its smallest period, in this order."""
    order = np.lexsort((q, end, begin, item))
    item, begin, end, q = item[order], begin[order], end[order], q[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
    return item[new], begin[new], end[new], q[new]


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts stored one after another: first word, one past the last, period; by first word, then period.

    ``words`` are hashes, ``bounds`` each text's first word and the end. A run
    is a stretch in which words one period apart are equal, that no neighbour
    extends, with at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words.
    """
    name, start, left, total = grammar(words, bounds)
    code, names = pd.factorize(name)
    one = np.zeros(len(names), np.int64)
    one[code[::-1]] = np.arange(len(code))[::-1]
    item, begin, end, q = crossing_runs(words, start[one], left[one], total[one])
    # Carry each symbol's runs to all of its occurrences.
    first = np.searchsorted(item, np.arange(len(names) + 1))
    times = np.diff(first)[code]
    place = np.repeat(np.arange(len(code)), times)
    run = np.arange(len(place)) - np.repeat(np.cumsum(times) - times, times) + first[code[place]]
    moved = start[place] - start[one[code[place]]]
    begin, end, q = begin[run] + moved, end[run] + moved, q[run]
    # Of stretches with one period, drop those inside another.
    order = np.lexsort((-end, begin, q))
    begin, end, q = begin[order], end[order], q[order]
    place = end + q * (len(words) + 1)
    largest = np.ones(len(q), bool)
    largest[1:] = place[1:] > np.maximum.accumulate(place)[:-1]
    begin, end, q = begin[largest], end[largest], q[largest]
    _, begin, end, q = smallest_periods(np.zeros(len(q), np.int64), begin, end, q)
    order = np.lexsort((q, begin))
    return begin[order], end[order], q[order]


def word_places(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word and one past its last."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = ~_is_space[data]
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Texts of the given words with one space between, ``bounds`` being each text's first word and the end."""
    space = np.ones(len(starts), np.int64)
    space[bounds[:-1][bounds[:-1] < bounds[1:]]] = 0
    sizes = ends - starts + space
    after = np.concatenate([[0], np.cumsum(sizes)])
    source = np.arange(after[-1]) + np.repeat(starts - space - after[:-1], sizes)
    text = data[source]
    text[after[:-1][space == 1]] = 32
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(after[bounds]), pa.py_buffer(text)).cast(pa.string())


def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, runs and collapsed text of each document (columns doc_id, text)."""
    for batch in batches:
        offsets, data = text_buffers(batch.column(1))
        for row, end_row in text_chunks(offsets):
            part = offsets[row : end_row + 1]
            words, bounds = word_hashes(part, data, lower=False)
            starts, ends = word_places(part - part[0], data[part[0] : part[-1]])
            begin, end, q = periodic_runs(words, bounds)
            text = np.searchsorted(bounds, begin, "right") - 1
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, begin + q, 1)
            np.add.at(change, end, -1)
            kept = np.cumsum(change[:-1]) == 0
            kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
            runs = pa.StructArray.from_arrays(
                [pa.array(begin - bounds[text]), pa.array(end - begin), pa.array(q)], ["start", "length", "period"]
            )
            places = np.searchsorted(text, np.arange(len(part))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(row, end_row - row),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(places), runs),
                    joined_words(data[part[0] : part[-1]], starts[kept], ends[kept], kept_bounds),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each text, and the text with every run cut to its first period.

    Needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of
    characters between ASCII white space, compared exactly. Returns one row per
    input row: doc_id, n_words, runs (start counted in words from 0, length,
    smallest period; by start, then period) and collapsed (the words that no
    run repeats, joined by one space). Null, empty and blank texts have no
    words, no runs and an empty collapsed text; rows that share a doc_id, or
    have none, are each treated alone. An empty table gives an empty result.
    """
    return docs.select("doc_id", "text").mapInArrow(run_batches, RUNS_SCHEMA)


def fuller_run(best: Column, run: Column) -> Column:
    """Of two runs the one with more repeats of its period, else the first."""
    return F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)


def run_line(run: Column) -> Column:
    """``start,length,period`` and a line feed."""
    return F.concat(F.concat_ws(",", *[run[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with the most repeats, and digests of all runs and of the collapsed text.

    The fullest run has the greatest exact length/period; ties go to the
    smallest start, then period. Without a run its columns are null.
    """
    found = repeated_runs(docs)
    return found.withColumn("top", F.reduce("runs", F.get("runs", F.lit(0)), fuller_run)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", run_line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
