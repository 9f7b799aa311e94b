"""Packing documents into training sequences with a grouping genetic algorithm.

Documents are tokenized and ended with an end token.  One longer than a sequence
is cut into full pieces; only its first piece may be shorter.  Full pieces fill
sequences of their own, so at most one piece of each document has to be packed.

Those pieces are dealt at random over worlds of a few thousand pieces.  Several
islands evolve a packing of the same world side by side.  An island crosses two
packings by injecting well-filled sequences of one into the other, taking apart
the sequences that hold a piece twice, and putting the displaced pieces back by
best fit.  After each epoch the best packing of an island moves to its
neighbour.  The packing with the fewest sequences wins.  A world's size does not
depend on the input's, so the number of worlds, not their memory, grows.

Edge cases: a null or empty text is just the end token.  Repeated rows and ids
are packed each.  Strings of special tokens in a text are ordinary text.
"""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.batches import text_slices
from tessera.llm.bpe import SPLIT_PATTERN, WHITE
from tessera.session import run_folder
from tessera.sources.tables import read_table

# Before the last of several white characters that precede a word.
LAST_SPACE = re.compile(f"(?<=[{WHITE}])(?=[{WHITE}][^{WHITE}])")
WORLD_PIECES = 4000
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 6


class Packing:
    """Pieces (by index) grouped into sequences that hold ``capacity`` tokens at most."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.groups: list[list[int]] = []
        self.free: list[int] = []

    def add_group(self, pieces: list[int]) -> None:
        self.groups.append(list(pieces))
        self.free.append(self.capacity - sum(self.lengths[k] for k in pieces))

    def best_fit(self, pieces: list[int]) -> None:
        """Put each piece, longest first, where the least room is left; open a sequence if none has room."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms = 0  # bit r is set if a sequence has exactly r tokens free
        for group, room in enumerate(self.free):
            by_room[room].append(group)
            rooms |= 1 << room
        for piece in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            length = self.lengths[piece]
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                group = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                self.groups[group].append(piece)
            else:
                room, group = self.capacity, len(self.groups)
                self.groups.append([piece])
                self.free.append(room)
            self.free[group] = room - length
            by_room[room - length].append(group)
            rooms |= 1 << (room - length)

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences are better; among equals, rather some full and some empty than all half full."""
        return -len(self.groups), sum((self.capacity - room) ** 2 for room in self.free)

    def crossed(self, other: Packing, rng: random.Random) -> Packing:
        """A child of this packing with well-filled sequences of ``other`` injected."""
        order = sorted(range(len(other.groups)), key=other.free.__getitem__)
        injected = [k for k in order[:max(1, len(order) * 3 // 4)] if rng.random() < 0.5] or order[:1]
        taken = {piece for k in injected for piece in other.groups[k]}
        child, displaced = Packing(self.lengths, self.capacity), []
        for k in injected:
            child.add_group(other.groups[k])
        for group, room in zip(self.groups, self.free):
            if taken.isdisjoint(group) and (room * 8 < self.capacity or rng.random() < 0.5):
                child.groups.append(list(group))
                child.free.append(room)
            else:
                displaced += [piece for piece in group if piece not in taken]
        child.best_fit(displaced)
        return child

    def numbers(self) -> list[int]:
        """Sequence number of each piece."""
        out = [0] * len(self.lengths)
        for number, group in enumerate(self.groups):
            for piece in group:
                out[piece] = number
        return out

    @classmethod
    def from_numbers(cls, lengths: list[int], capacity: int, numbers: list[int]) -> Packing:
        groups: dict[int, list[int]] = {}
        for piece, number in enumerate(numbers):
            groups.setdefault(number, []).append(piece)
        packing = cls(lengths, capacity)
        for group in groups.values():
            packing.add_group(group)
        return packing


def evolve(lengths: list[int], capacity: int, seed: int, guests: list[list[int]], generations: int) -> Packing:
    """The best packing an island finds, starting from best fit and the packings that moved in."""
    rng, least = random.Random(seed), -(-sum(lengths) // capacity)
    first = Packing(lengths, capacity)
    first.best_fit(range(len(lengths)))
    people = [first] + [Packing.from_numbers(lengths, capacity, guest) for guest in guests]
    while len(people) < POPULATION:
        packing, order = Packing(lengths, capacity), list(range(len(lengths)))
        rng.shuffle(order)
        packing.best_fit(order[:len(order) * 3 // 4])
        packing.best_fit(order[len(order) * 3 // 4:])
        people.append(packing)
    for _ in range(generations):
        people.sort(key=Packing.fitness, reverse=True)
        if len(people[0].groups) <= least:
            break
        people[-2:] = [people[0].crossed(rng.choice(people[1:-1]), rng),
                       rng.choice(people[1:-1]).crossed(people[0], rng)]
    return max(people, key=Packing.fitness)


def vocabulary_ranks(tokenizer_path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary whose ids are in the order of its merges.

    Its names write each byte as one character: printable Latin-1 characters stand
    for themselves, the other bytes for the characters from 256 on, in order.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
    return {bytes(map(byte_of.__getitem__, name)): number
            for name, number in tokenizer.get_vocab(with_added_tokens=False).items()
            if number not in tokenizer.get_added_tokens_decoder()}


class WholeTexts:
    """Ids of whole texts, as little-endian unsigned 32-bit integers.

    The split pattern's lookahead, which makes it slow, only says that of several
    white characters before a word the last one stands apart.  So texts are cut
    there and split by the pattern without it.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN.replace(r"|\s+(?!\S)", ""), mergeable_ranks=ranks,
                                          special_tokens={})

    def __call__(self, text: str) -> bytes:
        encode = self.encoding.encode_ordinary
        return b"".join([np.array(encode(part), "<u4").tobytes() for part in LAST_SPACE.split(text)])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids) of every document; ids are little-endian unsigned 32-bit integers.

    ``tokenizer_path`` is a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.
    """
    ranks = vocabulary_ranks(tokenizer_path)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = dict(rows.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WholeTexts(ranks)
        end, size = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in text_slices(batches, "text", 4 << 20):
            row, piece, start, length, ids = [], [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                tokens = encode(text or "") + end
                cuts = [0, *range(len(tokens) % size or size, len(tokens) + 1, size)]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    row.append(k)
                    piece.append(number)
                    start.append(a // 4)
                    length.append((b - a) // 4)
                    ids.append(tokens[a:b])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"])

    return rows.mapInArrow(run, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def _evolver(capacity: int, generations: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [evolve(r["lengths"], capacity, r["world"] * 31 + r["island"], [g for g in (r["own"], r["guest"]) if g],
                            generations) for r in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("world"), batch.column("island"), batch.column("pieces"), batch.column("lengths"),
                 pa.array([x.numbers() for x in found], pa.list_(pa.int32())),
                 pa.array([len(x.groups) for x in found], pa.int32())],
                names=["world", "island", "pieces", "lengths", "own", "sequences"])

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` (any columns, with a ``length`` of 1 to ``capacity``) with their sequence_id and offset."""
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    columns = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces.select(*columns, F.monotonically_increasing_id().alias("__row")).write.parquet(f"{folder}/pieces")
    stored = spark.read.parquet(f"{folder}/pieces")
    short = stored.where(F.col("length") < capacity).select("__row", "length")
    worlds = max(1, -(-short.count() // WORLD_PIECES))
    world = F.pmod(F.xxhash64("__row"), F.lit(worlds)).alias("world")
    items = F.sort_array(F.collect_list(F.struct("__row", F.col("length").cast("int").alias("length"))))
    islands = (short.groupBy(world).agg(items.alias("items"))
               .select("world", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"),
                       F.col("items.__row").alias("pieces"), F.col("items.length").alias("lengths"))
               .repartition(min(3 * worlds, spark.sparkContext.defaultParallelism * 4), "world", "island")
               .withColumn("own", F.lit(None).cast("array<int>")))
    for epoch in range(EPOCHS):
        best = islands.select("world", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("own").alias("guest"))
        evolved = (islands.join(best, ["world", "island"]) if epoch else
                   islands.withColumn("guest", F.lit(None).cast("array<int>")))
        schema = "world long, island int, pieces array<long>, lengths array<int>, own array<int>, sequences int"
        (evolved.select("world", "island", "pieces", "lengths", "own", "guest").mapInArrow(
            _evolver(capacity, GENERATIONS), schema).write.parquet(f"{folder}/epoch={epoch}"))
        islands = spark.read.parquet(f"{folder}/epoch={epoch}")
    winner = islands.groupBy("world").agg(
        F.min_by(F.struct("pieces", "lengths", "own"), F.struct("sequences", "island")).alias("best"))
    placed = (winner.select("world", F.explode(F.arrays_zip("best.pieces", "best.lengths", "best.own")).alias("p"))
              .select(F.col("p.pieces").alias("__row"), F.col("p.lengths").alias("__length"),
                      ((F.col("world") * 65536 + F.col("p.own")) * 2).alias("sequence_id")))
    before = "sum(__length) OVER (PARTITION BY sequence_id ORDER BY __row ROWS UNBOUNDED PRECEDING) - __length"
    placed = placed.select("__row", "sequence_id", F.expr(before).alias("offset"))
    full = stored.where(F.col("length") >= capacity).select(
        *columns, (F.col("__row") * 2 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.unionByName(stored.where(F.col("length") < capacity).join(placed, "__row")
                            .select(*columns, "sequence_id", "offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens.

    ``tokenizer_dir`` holds the vocabulary; it defaults to the environment variable TOKENIZER_DIR.
    """
    return pack_table(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_table(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of ``docs`` with a checksum of their ids, packed into sequences of 1024 tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, vocabulary).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces)
