"""Byte-pair encoding of words with a contiguous rank array, and decoding.

A word is cut into single symbols. The array of boundaries between its parts and
the array of ranks of adjacent parts lie side by side: the least rank names the
next merge, which deletes one boundary and refreshes the two ranks beside it.
Words are short, so scanning a few numbers beats keeping a queue. Corpora repeat
their words, so each worker remembers the ids of those it has met.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jerarca.llm.tables import read, slices, text_or_empty

TOKENIZER = "word_bpe_49k.json"
#: Longer words go to the library, whose queue takes less than quadratic time.
SHORT_WORD = 64
#: Words whose ids a worker remembers before it starts afresh, and the characters of the longest one.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 400_000, 40
_NONE = 1 << 60
#: Texts without these characters don't change when composed, and their lower case goes letter by letter.
_OTHER_LETTERS = regex.compile("[\u0130\u0180-\U0010FFFF]")


class WordEncoder:
    """Encodes and decodes with the vocabulary and merges of one tokenizer file.

    Latin text is lower-cased and cut into words here, by the tokenizer's own
    pattern. The library does so for all other text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.normalize = self.library.normalizer.normalize_str
        self.spell = self.library.pre_tokenizer.pre_tokenize_str
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.suffix = spec["model"]["end_of_word_suffix"] or ""
        self.vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = regex.compile(f"({'|'.join(map(regex.escape, self.added))})" if self.added else "(?!)")
        words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.latin_words = regex.compile(words.replace(r"\s", r"\t-\r \x85\xa0")).findall
        self.symbols = {c: "".join(part for part, _ in self.spell(chr(c))) for c in range(0x180)}
        by_id = {number: token for token, number in (self.vocabulary | self.added).items()}
        self.tokens = [by_id.get(i, "").encode() for i in range(max(by_id) + 1)]
        self.known: tuple[dict[str, bytes], ...] = ({}, {})  # of other and of Latin words

    def merge(self, word: str) -> list[int]:
        """The ids of one word, already spelt in the symbols of the vocabulary."""
        if len(word) > SHORT_WORD:
            return [token.id for token in self.library.model.tokenize(word)]
        text, rank = word + self.suffix, self.ranks.get
        bounds = [*range(len(word)), len(text)]
        ranks = [rank((text[i], text[i + 1:end]), _NONE) for i, end in enumerate(bounds[2:])]
        while ranks and (least := min(ranks)) < _NONE:
            at = ranks.index(least)
            del bounds[at + 1], ranks[at]
            for i in (at - 1, at):
                if 0 <= i < len(ranks):
                    first, middle, last = bounds[i:i + 3]
                    ranks[i] = rank((text[first:middle], text[middle:last]), _NONE)
        return [self.vocabulary[text[a:b]] for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit numbers in the machine's byte order."""
        ids = []
        for i, part in enumerate(self.special.split(text)):
            if i % 2:
                ids.append(array("I", [self.added[part]]).tobytes())
                continue
            latin = _OTHER_LETTERS.search(part) is None
            known = self.known[latin]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in self.latin_words(part.lower()) if latin else (w for w, _ in self.spell(self.normalize(part))):
                own = known.get(word)
                if own is None:
                    own = array("I", self.merge(word.translate(self.symbols) if latin else word)).tobytes()
                    if len(word) <= REMEMBERED_LENGTH:
                        known[word] = own
                ids.append(own)
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' own spelling in UTF-8, parted by spaces, as the library decodes without a decoder."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_words(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every document; ids are packed as little-endian unsigned 32-bit numbers.

    Texts of any length are encoded whole. A NULL or empty text, or one of white
    space alone, has no ids. Rows with the same ``doc_id`` are encoded each, and
    columns other than ``doc_id`` and ``text`` are left out.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in slices(batches):
            ids = [np.frombuffer(encoder.encode(text), np.uint32).astype("<u4").tobytes()
                   for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty()).mapInArrow(
        encoded, "doc_id long, ids binary")


def decode_words(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of the packed ``ids``, to rows of ``doc_id`` and ``ids``."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in slices(batches):
            texts = [encoder.decode(np.frombuffer(ids, "<u4")) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, decoded string")


def document_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of all documents' ids and of the text decoded from them.

    The vocabulary is in the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    texts = decode_words(encode_words(read(spark, base_dir, "documents"), path), path)
    return texts.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
