"""Packing token sequences by bin completion with branch and bound.

Only the lengths matter for packing, and there are at most as many lengths as a
sequence has tokens. So the plan is made over the number of pieces of each
length, whatever the number of documents, and pieces then look up their place.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.tables import number_within, read, text_or_empty

TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
#: Fillings tried for one sequence before its best one so far is taken.
SEARCH_STEPS = 2_000
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
_MARKS = "!#$%&*,."


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class WordIds(dict):
    """Little-endian unsigned 32-bit ids of words, encoded when first met.

    This is exact for tokenizers that drop white space, as none of their tokens
    reaches over a space. Marks behind a letter that end a word are tokens of
    their own and are looked up apart. A word of Latin letters is one token before
    the merges, so it goes straight to them, each letter as the tokenizer spells it.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        # \u0130 becomes two characters, of which the second is no letter and joins marks behind it.
        self.spelt = {chr(c): self._spell(chr(c)) for c in range(0x300)
                      if chr(c).isalpha() and len(self.tokenizer.normalizer.normalize_str(chr(c))) == 1}

    def _spell(self, letter: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_MARKS)
        if stem != word and stem[-1:].isalpha() and stem[-1] != "\u0130":
            ids = self[stem] + self[word[len(stem):]]
        elif word and self.spelt.keys() >= set(word):
            ids = _packed(token.id for token in self.merge("".join(map(self.spelt.get, word))))
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every text, end it with the end id and cut only what exceeds ``limit``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32``. A NULL text
    counts as empty, so its only token is the end id.
    """
    end = END_ID.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_path)
        for batch in batches:
            rows, places = [], []
            for place, text in enumerate(batch.column(1)):
                ids = known.of_text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at:at + 4 * limit]
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    places.append(place)
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places, pa.int64())), pa.array(columns[0], pa.int32()),
                 *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_filling(counts: np.ndarray, room: int, steps: int = SEARCH_STEPS) -> list[int]:
    """Lengths from ``counts`` that fill ``room`` with the least waste found.

    Branch and bound over fillings in order of falling lengths. The first branch
    takes the longest piece that still fits each time, which is the best-fit
    solution and the first incumbent. A branch ends where all shorter pieces
    together could not beat the incumbent, and the search ends without waste.
    A filling is left as soon as a longer piece would still fit, since the longer
    one dominates it.
    """
    available = np.flatnonzero(counts[:room + 1])
    reach = np.cumsum(available * counts[available])
    best: list[int] = []
    least, left = room, steps
    stack = [(room, len(available) - 1, 0, [])]
    while stack and least and left:
        left -= 1
        space, at, used, chosen = stack.pop()
        at = min(at, int(np.searchsorted(available, space, "right")) - 1)
        if at < 0 or space - reach[at] >= least:
            continue
        length = int(available[at])
        stack.append((space, at - 1, 0, chosen))
        if used < counts[length]:
            taken = [*chosen, length]
            if space - length < least:
                best, least = taken, space - length
            # The next one may be as long again; ``used`` counts those of this length.
            stack.append((space - length, at, used + 1 if space >= 2 * length else 0, taken))
    return best


class Pattern(NamedTuple):
    """Sequences of equal make-up: how many there are, and the lengths in each."""
    sequences: int
    lengths: tuple[int, ...]


def plan_patterns(pieces: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Fill sequences around the longest piece left until no piece is left."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in pieces.items():
        counts[length] = number
    patterns = []
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        lengths = (longest, *best_filling(counts, capacity - longest))
        counts[longest] += 1
        need = Counter(lengths)
        sequences = min(int(counts[length]) // number for length, number in need.items())
        for length, number in need.items():
            counts[length] -= sequences * number
        patterns.append(Pattern(sequences, lengths))
    return patterns


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first rank, per sequence, first sequence, offset), in order.

    Pieces of a length fill the patterns in turn by their rank.
    """
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for pattern in patterns:
        offset = 0
        for length, number in Counter(pattern.lengths).items():
            rows.append((length, taken[length], number, sequence, offset))
            taken[length] += number * pattern.sequences
            offset += number * length
        sequence += pattern.sequences
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    The driver sees one count per length. Columns other than ``length`` stay.
    """
    ranked = number_within(pieces, "length", "_rank", "pieces")
    counts = {row[0]: row[1] for row in ranked.groupBy("length").count().collect()}
    places = _places(plan_patterns(counts, capacity))
    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.searchsorted(places[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            row = np.empty(len(length), np.int64)
            for value in np.unique(length):
                own, first, last = length == value, starts[value], starts[value + 1]
                row[own] = first + np.searchsorted(places[first:last, 1], rank[own], "right") - 1
            _, first_rank, number, sequence, offset = places[row].T
            turn = rank - first_rank
            rest = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(sequence + turn // number),
                 pa.array(offset + turn % number * length)],
                [*rest.schema.names, "sequence_id", "offset"])

    return ranked.mapInArrow(placed, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack(token_pieces(read(spark, base_dir, "documents"), path))
