"""Documents packed into training sequences of fixed length with little waste.

Only lengths matter for packing, and there are no more lengths than tokens in a
sequence.  So the search runs over how many pieces there are of each length, not
over the pieces, and takes equally filled sequences in one step; Spark counts
the pieces before and places them after.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shroud.llm.bpe import default_tokenizer, definition_of, ready_tokenizer
from shroud.llm.tables import read, written

CAPACITY = 4096
END_ID = 1
FILLINGS = 64  # fillings looked at for one largest piece before the best is taken
PLACE_LENGTHS = 8  # lengths tried at each place of these
STEPS = 20_000  # steps of the search, after which the best packing so far stands;
# the first packing is always finished
LOOKS = 5_000_000  # pieces looked at for further fillings, after which only the first ones count
SHARDS = 256  # parts in which the pieces of one length are numbered


@dataclass
class Filling:
    """``repeats`` sequences that each hold pieces of these lengths."""

    lengths: tuple[int, ...]
    repeats: int


@dataclass
class Search:
    capacity: int
    counts: dict[int, int]
    sizes: list[int] = field(init=False)  # lengths still to place, ascending
    looks: int = 0  # pieces looked at for further fillings

    def __post_init__(self):
        self.counts = {n: c for n, c in self.counts.items() if c > 0}
        self.sizes = sorted(self.counts)

    def take(self, lengths: tuple[int, ...], repeats: int) -> None:
        for n in lengths:
            self.counts[n] = self.counts.get(n, 0) - repeats
        for n in set(lengths):
            if not self.counts[n]:
                self.sizes.remove(n)

    def give_back(self, filling: Filling) -> None:
        for n in filling.lengths:
            if not self.counts[n]:
                self.sizes.insert(bisect_right(self.sizes, n), n)
            self.counts[n] += filling.repeats

    def least_bins(self) -> int:
        """Sequences that any packing of the rest needs: as many as its tokens
        fill, and one for each piece longer than half a sequence."""
        tokens = sum(n * self.counts[n] for n in self.sizes)
        halves = sum(self.counts[n] for n in self.sizes if 2 * n > self.capacity)
        return max(-(-tokens // self.capacity), halves)

    def fillings(self, waste_bound: int) -> list[tuple[int, tuple[int, ...]]]:
        """``(waste, lengths)`` of undominated fillings around the largest piece,
        best fit first, within the waste that a better packing can afford.

        Left out are fillings to which another piece could be added, or in which
        one could be swapped for a longer one: they are never better.
        """
        largest = self.sizes[-1]
        found: list[tuple[int, tuple[int, ...]]] = []

        # each entry: lengths chosen, room left, the next length to add, and how many were tried
        begun = [[(largest,), self.capacity - largest, None, 0]]
        while begun:
            chosen, room, at, tried = begun[-1]
            if at is None:
                at = bisect_right(self.sizes, min(room, chosen[-1])) - 1
            while at >= 0 and self.counts[self.sizes[at]] <= chosen.count(self.sizes[at]):
                at -= 1
            if at >= 0 and tried < PLACE_LENGTHS:
                begun[-1][2:] = at - 1, tried + 1
                begun.append([(*chosen, self.sizes[at]), room - self.sizes[at], None, 0])
                continue
            begun.pop()
            if at < 0 and not tried:
                if room <= waste_bound and not self.dominated(chosen, room):
                    found.append((room, chosen))
                if not room or len(found) >= FILLINGS:
                    break
        return sorted(found, key=lambda f: (f[0], len(f[1])))

    def all_fillings(self, waste_bound: int) -> Iterator[tuple[int, tuple[int, ...], bool]]:
        """``(waste, lengths, once)``: the ones of :meth:`fillings`, then every other
        undominated one, each to be repeated as often as pieces last or taken ``once``.

        Goes on only when asked for more; by then, the pieces must be as they were.
        """
        first = self.fillings(waste_bound)
        yield from ((*f, False) for f in first)
        if first and not first[0][0] and len(first[0][1]) <= 2:
            return  # one piece fills the room exactly, which no other filling beats
        yield from ((*f, True) for f in first)
        seen = {lengths for _, lengths in first}

        begun = [((self.sizes[-1],), self.capacity - self.sizes[-1])]
        while begun and self.looks < LOOKS:
            chosen, room = begun.pop()
            fit = self.sizes[: bisect_right(self.sizes, min(room, chosen[-1]))]
            self.looks += (len(fit) + 1) * len(chosen)
            longer = [((*chosen, n), room - n) for n in fit if self.counts[n] > chosen.count(n)]
            begun += longer
            if not longer and room <= waste_bound and chosen not in seen and not self.dominated(chosen, room):
                yield room, chosen, False
                yield room, chosen, True

    def dominated(self, chosen: tuple[int, ...], room: int) -> bool:
        if not room:
            return False
        for n in set(chosen[1:]):
            longer = self.sizes[bisect_right(self.sizes, n) : bisect_right(self.sizes, n + room)]
            if any(self.counts[x] > chosen.count(x) for x in longer):
                return True
        return False


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Fillings that together hold ``counts[n]`` pieces of each length ``n``, in
    as few sequences as the search finds.

    Bin completion: fill the sequence of the largest piece left in the best way,
    as often as pieces last, and go on; when that needs more sequences than the
    lower bound, come back and try the next best fillings, but only while their
    waste leaves room for a better packing than the best one so far.
    """
    bound = Search(capacity, dict(counts)).least_bins()
    best = better_packing(Search(capacity, dict(counts)), [], bound, every=False)
    if sum(f.repeats for f in best) > bound:
        # full sequences can stay if the pieces of the others fit into fewer
        full = [f for f in best if sum(f.lengths) == capacity]
        rest: Counter[int] = Counter()
        for f in best:
            if sum(f.lengths) < capacity:
                rest.update({n: f.repeats * c for n, c in Counter(f.lengths).items()})
        fewest = bound - sum(f.repeats for f in full)
        repacked = better_packing(Search(capacity, dict(rest)), [f for f in best if sum(f.lengths) < capacity], fewest, every=True)
        best = full + repacked
    if sum(f.repeats for f in best) > bound:
        best = better_packing(Search(capacity, dict(counts)), best, bound, every=True)
    return best


def better_packing(search: Search, best: list[Filling], bound: int, every: bool) -> list[Filling]:
    """The best packing that the search finds, or ``best`` if none has fewer
    sequences.  Tries the first fillings of each largest piece, or ``every`` one."""
    capacity = search.capacity
    tokens = sum(n * c for n, c in search.counts.items())
    fewest = sum(f.repeats for f in best) or sum(search.counts.values()) + 1
    path: list[Filling] = []
    used = waste = 0
    choices: list[Iterator[tuple[int, tuple[int, ...], bool]]] = []
    steps = 0
    while steps < STEPS or not best:
        steps += 1
        if not search.sizes:
            if used < fewest:
                best, fewest = list(path), used
            if fewest == bound:
                break
        options: Iterator[tuple[int, tuple[int, ...], bool]] = iter(())
        if search.sizes and used + search.least_bins() < fewest:
            most = (fewest - 1) * capacity - tokens - waste
            options = search.all_fillings(most) if every else ((*f, False) for f in search.fillings(most))
        choices.append(options)
        while choices and (choice := next(choices[-1], None)) is None:
            choices.pop()
            if path:
                last = path.pop()
                search.give_back(last)
                used -= last.repeats
                waste -= last.repeats * (capacity - sum(last.lengths))
        if not choices:
            break
        left, lengths, once = choice
        repeats = 1 if once else min(search.counts[n] // lengths.count(n) for n in set(lengths))
        search.take(lengths, repeats)
        path.append(Filling(lengths, repeats))
        used += repeats
        waste += repeats * left
    return best


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``<id_col>, piece, start, length, ids_crc32``.

    A document is its tokens and ``end_id``; one of more than ``capacity`` tokens
    is cut into pieces of that many, the last of which may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer))
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = ready_tokenizer(shared.value, by_library=True)
        for batch in batches:
            which, rows = [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                ids = tokens.encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    which.append(i)
                    rows.append((k, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), pa.int64(), pa.int64()])] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which)), *columns], [id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def place(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``cut``, a written table with a ``length`` from 1 to ``capacity`` in every
    row, with ``sequence_id`` and ``offset`` behind its columns.

    The rows of a sequence follow each other from offset 0 without gaps.  Equal
    lengths are dealt by hash into shards and numbered there, so that no task
    sees all rows of a common length.
    """
    rest = [c for c in cut.columns if c not in ("sequence_id", "offset")]
    sharded = cut.select(*rest).withColumn("_shard", F.pmod(F.xxhash64(*rest), F.lit(SHARDS)))
    sizes = written(sharded.groupBy("length", "_shard").agg(F.count("*").alias("_n")), "lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = slot_table(pack_lengths(counts, capacity))

    before = Window.partitionBy("length").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "_shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("length", "_shard").orderBy(*[c for c in rest if c != "length"])
    ranked = sharded.withColumn("_rank", F.row_number().over(within)).join(first, ["length", "_shard"])

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(slots["key"], length.to_numpy() * KEY + rank.to_numpy(), side="right") - 1
        nth = rank.to_numpy() - slots["first"][at]
        each = slots["each"][at]
        return pd.DataFrame({"sequence_id": slots["bin"][at] + nth // each, "offset": slots["offset"][at] + nth % each * length.to_numpy()})

    return ranked.withColumn("_seat", seat("length", F.col("_first") + F.col("_rank") - 1)).select(*rest, "_seat.*")


KEY = 1 << 48  # above any number of pieces of one length


def slot_table(fillings: list[Filling]) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their number among its pieces: from
    number ``first`` on, ``each`` of them to every sequence from ``bin`` on, at
    ``offset`` and behind.  Sorted by ``key``, length and number in one."""
    rows, given, bins = [], {}, 0
    for f in fillings:
        offset = 0
        for n in dict.fromkeys(f.lengths):
            each, first = f.lengths.count(n), given.get(n, 0)
            rows.append((n * KEY + first, first, each, bins, offset))
            given[n] = first + each * f.repeats
            offset += each * n
        bins += f.repeats
    table = np.array(sorted(rows), "i8").reshape(-1, 5)
    return dict(zip(["key", "first", "each", "bin", "offset"], table.T))


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each piece of each document lies: ``<id_col>, piece, start, length,
    ids_crc32, sequence_id, offset``.

    Null and empty texts are pieces of just the end token.  Null ids and repeated
    rows are packed like others; other columns are not read.
    """
    return place(written(pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces"), capacity)


def pack_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack(read(spark, base, "documents", "doc_id", "text"), tokenizer or default_tokenizer())
