"""Byte-level BPE encoding and decoding with per-prefix last tokens.

A text is cut by the split pattern of the rank files and every match is encoded
by itself.  For each byte prefix of a match there is exactly one token that can
end its encoding; ``PrefixEncoding`` stores it.  The candidates are the tokens
that end at the prefix; the right one can also stand after the last token of the
remaining shorter prefix, which holds if no merge across their border would come
first.  So the work per byte is bounded by the
longest token, text can be appended without encoding it again, and an edit is
encoded anew only until the stored tokens agree with the old ones.

Documents are encoded batch by batch.  Words repeat, so the ids of each word are
remembered within a task, up to a fixed number of words.  Ids are returned as
binary, little-endian unsigned 32-bit integers, the usual form of token files.

Edge cases: a null text counts as empty; strings of special tokens are ordinary
text; other columns and repeated rows pass through as they are.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tessera.llm.batches import source_last, text_slices
from tessera.sources.tables import read_table

# Split pattern that belongs to the byte-level BPE rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pieces at which the split pattern always cuts: a word with the space before it, or white space.
WORDS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
REMEMBERED_WORDS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """A vocabulary of ranked byte tokens; lower ranks merge first, so a token ranks above its parts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.known: dict[tuple[int, int], bool] = {}
        self._edges: tuple[dict, dict] = ({}, {})

    def merge(self, data: bytes, down_to: int = 1) -> list[bytes]:
        """Tokens of a short byte string by merging its lowest-ranked neighbours first, until ``down_to`` are left."""
        get, never = self.ranks.get, 1 << 62
        parts = [data[k:k + 1] for k in range(len(data))]
        ranks = [get(data[k:k + 2], never) for k in range(len(data) - 1)]
        while len(parts) > down_to:
            lowest = min(ranks)
            if lowest == never:
                break
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = get(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = get(parts[at] + parts[at + 1], never)
        return parts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one end (0: left, 1: right) of ``token`` while it is merged, smallest
        first, each with the rank of the merge that takes it up."""
        edge = self._edges[side].get(token)
        if edge is None:
            edge = [(token, 1 << 62)]
            if len(token) > 1:
                part = self.merge(token, 2)[-side]
                inner = self._edge(part, side)
                edge = [*inner[:-1], (part, self.ranks[token]), *edge]
            self._edges[side][token] = edge
        return edge

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand directly after ``left`` in an encoding.

        It cannot if, while both are merged from bytes, a part at the end of
        ``left`` would merge with the part at the start of ``right`` before
        either is taken up inside its own token.  Of equal ranks the merge
        further left goes first.
        """
        ends, starts, i, j = self._edge(self.tokens[left], 1), self._edge(self.tokens[right], 0), 0, 0
        allowed = True
        while True:
            (end, end_taken), (start, start_taken) = ends[i], starts[j]
            across = self.ranks.get(end + start)
            if across is not None and across < end_taken and across <= start_taken:
                allowed = False
                break
            if i == len(ends) - 1 and j == len(starts) - 1:
                break
            if end_taken <= start_taken:
                i += 1
            else:
                j += 1
        self.known[left, right] = allowed
        return allowed

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern; a match that is a token itself is that token."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else PrefixEncoding(self, piece).ids()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixEncoding:
    """Byte string with the last token of each of its prefixes' encodings."""

    def __init__(self, bpe: ByteBpe, data: bytes = b""):
        self.bpe, self.data, self.last = bpe, b"", []
        self.append(data)

    def _last_token(self, end: int) -> int:
        get, known, last, data = self.bpe.ranks.get, self.bpe.known.get, self.last, self.data
        for start in range(max(0, end - self.bpe.longest), end):
            token = get(data[start:end])
            if token is not None:
                if not start:
                    return token
                before = last[start - 1]
                fits = known((before, token))
                if fits or fits is None and self.bpe.follows(before, token):
                    return token
        raise ValueError("the vocabulary lacks a single byte")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored stays valid."""
        start = len(self.data)
        self.data += more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def become(self, data: bytes) -> None:
        """Turn into the encoding of ``data``, keeping what both byte strings begin with."""
        same = len(os.path.commonprefix((self.data, data)))
        del self.last[same:]
        self.data = self.data[:same]
        self.append(data[same:])

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; returns how many prefixes were encoded again."""
        old = self.last[stop:]
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start:]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            token = self._last_token(end)
            self.last.append(token)
            behind = end - start - len(new) - 1
            same = same + 1 if behind >= 0 and old[behind] == token else 0
            if same >= self.bpe.longest:
                self.last += old[behind + 1:]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.bpe.tokens[out[-1]])
        return out[::-1]


class BpeWords:
    """Encodes lists of words; remembers matches of the split pattern, up to a fixed number of them."""

    def __init__(self, bpe: ByteBpe):
        self.bpe = bpe
        self.known: dict[str, bytes] = {}
        self.pattern = regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{WHITE}")
                                     .replace(r"\S", f"[^{WHITE}]").replace(r"\s", f"[{WHITE}]"))

    def __call__(self, words: list[str]) -> list[bytes]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        split = [self.pattern.findall(word) for word in words]
        state = PrefixEncoding(self.bpe)
        for piece in sorted({piece for piece in chain.from_iterable(split) if piece not in self.known}):
            data = piece.encode()
            whole = self.bpe.ranks.get(data)
            if whole is None:  # neighbours in this order share prefixes, whose last tokens are used again
                state.become(data)
            self.known[piece] = np.array(state.ids() if whole is None else [whole], "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


class TextEncoder:
    """Encodes whole texts word by word with ``encode_words``; remembers words, up to a fixed number of them."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self.encode_words = encode_words
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        words = [WORDS.findall(text) for text in texts]
        new = list({word for word in chain.from_iterable(words) if word not in self.known})
        self.known.update(zip(new, self.encode_words(new)))
        return [b"".join(map(self.known.__getitem__, row)) for row in words]


def _with_binary(docs: DataFrame, source: str, target: str, convert) -> DataFrame:
    """``docs`` with binary column ``target``; ``convert()`` gives each task its function of a list."""
    kept = [c for c in docs.columns if c != target]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{source}`").alias("__source"))
    schema = StructType([f for f in docs.schema if f.name != target] + [StructField(target, BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = convert()
        for batch in text_slices(batches, "__source", 4 << 20):
            values = pa.array(function(batch.column("__source").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], values], names=[*kept, target])

    return source_last(rows).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text; a column named ``ids_col`` is replaced."""
    ranks = read_ranks(ranks_path)

    def convert():
        encoder = TextEncoder(BpeWords(ByteBpe(ranks)))
        return lambda texts: encoder([text or "" for text in texts])

    return _with_binary(docs, text_col, ids_col, convert)


def decode_ids(docs: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that each row's token ids stand for; a column named ``bytes_col`` is replaced."""
    ranks = read_ranks(ranks_path)

    def convert():
        bpe = ByteBpe(ranks)
        return lambda rows: [bpe.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in rows]

    return _with_binary(docs, ids_col, bytes_col, convert)


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the bytes they decode to.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, ranks).select("doc_id", "ids")
    return decode_ids(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
