"""Byte-level BPE encoding by a lazily determinised transducer, and streaming decoding.

Byte-pair merges have a useful property: two tokens may stand side by side in
an encoding exactly if merging their joined bytes keeps the border between
them.  So exactly one token can end each prefix of a text, and a text can be
encoded from left to right.  The transducer reads one byte at a time.  Its
state is the longest suffix read that may begin a token, which stands for all
places where a token may still be open; states and moves are built when a text
first needs them.  Tokens are emitted once no open token reaches over their
end, which takes no more lookahead than the longest token has bytes.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import math
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statframe.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pieces that are encoded separately; published with the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_INNER_BLANK = re.compile(r"\s (?:\s|\Z)")
# Entries that each cache of a Python worker holds before it starts afresh.
MAX_CACHED = 1_000_000
DECODE_BLOCK = 8_192


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token ids by token bytes from a rank file's content (base64 and id per line)."""
    pairs = (line.split() for line in lines.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteTransducer:
    """Encode byte strings under merge ranks; the id of a token is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._longest = max(map(len, ranks))
        self._starts = {token[:n] for token in ranks for n in range(1, len(token))}
        self._edges: dict[tuple[int, int], list[tuple[bytes, float]]] = {}
        self._neighbours: dict[int, bool] = {}
        # The first state has read nothing.  Each other one has the tokens that
        # end there, with their lengths, and whether a longer one may be open.
        self._numbers = {b"": 0}
        self._suffixes = [b""]
        self._moves: dict[int, tuple[int, list[tuple[int, int]], bool]] = {}

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        return list(chain.from_iterable(self.stream(piece)))

    def stream(self, piece: Iterable[int]) -> Iterator[list[int]]:
        """The token ids of one piece, part by part, while its bytes are read.

        Tokens come out once no open one reaches over their end.  Where one is open
        all the time, those that every open path shares come out each time that
        as many bytes as the longest token has were read.
        """
        if len(self._neighbours) > MAX_CACHED:
            self._neighbours.clear()
        moves, neighbours = self._moves, self._neighbours
        state, ends, lengths = 0, [-1], [0]  # the token that ends at each place read
        due = 2 * self._longest
        for byte in piece:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = moves[state << 8 | byte] = self._move(state, byte)
            state, endings, is_open = move
            for length, token in endings:
                before = ends[-length]
                if before >= 0:
                    pair = before << 32 | token
                    fits = neighbours.get(pair)
                    if fits is None:
                        fits = neighbours[pair] = self._stay_apart(before, token)
                    if not fits:
                        continue
                ends.append(token)
                lengths.append(length)
                break
            if not is_open:
                yield self._emit(ends, lengths, len(ends) - 1)
                ends, lengths = [ends[-1]], [0]
            elif len(ends) > due:
                place = self._shared_place(lengths)
                yield self._emit(ends, lengths, place)
                ends, lengths = ends[place:], [0, *lengths[place + 1:]]
                due = len(ends) + self._longest
        yield self._emit(ends, lengths, len(ends) - 1)

    def _shared_place(self, lengths: list[int]) -> int:
        """The last place that the paths to all places where a token may be open go through."""
        places = set(range(len(lengths) - self._longest, len(lengths)))
        while len(places) > 1:
            last = max(places)
            places.remove(last)
            places.add(last - lengths[last])
        return places.pop()

    @staticmethod
    def _emit(ends: list[int], lengths: list[int], place: int) -> list[int]:
        """The tokens that lead to a place, from the first place on."""
        path = []
        while place:
            path.append(ends[place])
            place -= lengths[place]
        path.reverse()
        return path

    def _move(self, state: int, byte: int) -> tuple[int, list[tuple[int, int]], bool]:
        """The state after one more byte, the tokens that end there, and whether one is open."""
        suffix = self._suffixes[state] + bytes((byte,))
        tails = [suffix[k:] for k in range(len(suffix))]
        endings = [(len(tail), self.ranks[tail]) for tail in tails if tail in self.ranks]
        rest = next((tail for tail in tails if tail in self._starts), b"")
        number = self._numbers.setdefault(rest, len(self._suffixes))
        if number == len(self._suffixes):
            self._suffixes.append(rest)
        return number, endings, bool(rest)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens keeps the border between them.

        Follows the parts on both sides of the border as they grow, each at the
        rank of its next merge.  A merge across the border wins if its rank is
        lower, or equal to that on its right.
        """
        a, b = iter(self._edge(left, -1)), iter(self._edge(right, 0))
        (part_a, next_a), (part_b, next_b) = next(a), next(b)
        while True:
            across = self.ranks.get(part_a + part_b, math.inf)
            if across < next_a and across <= next_b:
                return False
            if next_a == next_b == math.inf:
                return True
            if next_a <= next_b:
                part_a, next_a = next(a)
            else:
                part_b, next_b = next(b)

    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at one end of a token while it is merged, smallest first,
        each with the rank of the merge that ends it."""
        edge = self._edges.get((token, side))
        if edge is None:
            part, rank, edge = self.tokens[token], math.inf, []
            while True:
                edge.append((part, rank))
                if len(part) == 1:
                    break
                rank = self.ranks[part]
                part = self.merge(part, rank)[side]
            edge.reverse()
            self._edges[token, side] = edge
        return edge

    def merge(self, piece: bytes, below: float = math.inf) -> list[bytes]:
        """Merge by definition, with ranks under ``below``: the pair of lowest rank, leftmost first."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, math.inf), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below or rank == math.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


class TextEncoder:
    """Encode and decode whole texts; pieces seen before are looked up."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.transducer = ByteTransducer(ranks)
        self._pieces = regex.compile(pattern)
        self._known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """The token ids of a text, without special tokens.

        No piece reaches over a blank but to take one at its start, unless the
        blank stands within or ends a run of white space.  Other texts are cut at
        their blanks, so that a word seen before costs one look-up.
        """
        if _INNER_BLANK.search(text):
            return list(self._encode_part(text))
        known = self._known
        if len(known) > MAX_CACHED // 2:
            known.clear()
        first, *words = text.split(" ")
        for word in set(words).difference(known):
            known[word] = self._encode_part(" " + word)
        return list(chain(self._encode_part(first),
                          chain.from_iterable(map(known.__getitem__, words))))

    def _encode_part(self, text: str) -> tuple[int, ...]:
        pieces = self._pieces.findall(text)
        return tuple(chain.from_iterable(self.transducer.encode(p.encode()) for p in pieces))

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Decode a stream of ids block by block.

        A character whose bytes are spread over tokens is held back until its
        last byte has come; bytes that form no character become U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while block := list(islice(ids, DECODE_BLOCK)):
            yield decoder.decode(b"".join(map(self.transducer.tokens.__getitem__, block)))
        yield decoder.decode(b"", final=True)


# One encoder per rank table and Python worker, kept from task to task.
_encoders: dict[str, TextEncoder] = {}


def _encoder(digest: str, lines: bytes) -> TextEncoder:
    if digest not in _encoders:
        _encoders.clear()
        _encoders[digest] = TextEncoder(read_ranks(lines))
    return _encoders[digest]


def encode_documents(documents: DataFrame, ranks_path: str, id_col: str = "doc_id",
                     text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Columns: id, n_tokens, ids_sha256 (of the decimal ids joined by commas),
    decoded_sha256 (of the decoded text's bytes) and, if asked for, ids.  One
    row per input row.  Null texts count as empty and have no tokens.
    """
    with open(ranks_path, "rb") as file:
        lines = file.read()
    digest = hashlib.sha256(lines).hexdigest()
    # The rank table is a fixed file of about a megabyte.
    shared = documents.sparkSession.sparkContext.broadcast(lines)
    id_type = documents.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(digest, shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text or "")
                decoded = hashlib.sha256()
                for part in encoder.decode(ids):
                    decoded.update(part.encode())
                row = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                       decoded.hexdigest())
                rows.append(row + (ids,) if with_ids else row)
            columns = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids
            out = pd.DataFrame(rows, columns=columns)
            out.insert(0, "id", batch["id"])
            yield out

    schema = f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInPandas(encode, schema + ", ids array<int>" * with_ids).withColumnRenamed(
        "id", id_col)


def document_tokens(spark, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document; ranks default to those in ``TOKENIZER_DIR``."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encode_documents(read_table(spark, data_dir, "documents"), ranks_path, with_ids=False)
