"""Byte-pair encoding and decoding of a corpus through tables of distinct words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.common import table

#: Characters of distinct words that a task remembers; beyond that it starts a new table.
MOST_CHARS = 12_000_000
#: Documents that are returned together.
STEP = 500

LETTERS, DIGITS, MARKS = "A-Za-zÀ-ÖØ-öø-ɏ", "0-9", "!-/:-@\\[-`{-~¡-©«-±´¶-¸»¿×÷‐-‧‰-⁞€"
SHORT_FORMS = "'(?:s|t|re|ve|m|ll|d)"
_ONE_WORD = re.compile(f"{SHORT_FORMS}| ?(?:[{LETTERS}]+|[{DIGITS}]+|[{MARKS}]+)")
# A byte-level vocabulary starts new words at white space, and a word takes one space before it along.
_UNITS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# The usual one also cuts between letters, digits and marks.  A run beside any other character stays with it up to the next white space.
_WORDS = re.compile(f"{SHORT_FORMS}| ?[{LETTERS}]+(?![^\\s{DIGITS}{MARKS}])| ?[{DIGITS}]+(?![^\\s{LETTERS}{MARKS}])"
                    f"| ?[{MARKS}]+(?![^\\s{LETTERS}{DIGITS}])|{_UNITS.pattern}")
# Characters that Python takes for white space but a vocabulary's pattern does not.
_OTHER_SPACE = re.compile("[\x1c-\x1f]")


def split_words(text: str, usual: bool = True) -> list[str]:
    """Cut a text where no token of a byte-level vocabulary can cross; joined, the words are the text.

    ``usual`` is for vocabularies that cut words by the common pattern of
    letters, digits and marks; for others the text is cut at white space alone.
    """
    if _OTHER_SPACE.search(text):
        return [text]
    return (_WORDS if usual else _UNITS).findall(text)


def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path)
    found.no_padding()
    found.no_truncation()
    return found


def byte_characters() -> dict[int, str]:
    """The printable character that a byte-level vocabulary writes for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(printable)))}


def piece_bytes(tokenizer) -> list[bytes]:
    """The bytes that each id of a byte-level vocabulary stands for, by id."""
    shown = {char: byte for byte, char in byte_characters().items()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        pieces[i] = bytes(shown[c] for c in token) if all(c in shown for c in token) else token.encode()
    return pieces


class WordTable(dict):
    """Distinct words with their ids (little-endian 32-bit integers); every word is encoded when it is first looked up."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = _tokenizer(path)
        self.model, self.shown = self.tokenizer.model, byte_characters()
        self.pieces = np.array(piece_bytes(self.tokenizer), dtype=object)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        cut = self.tokenizer.pre_tokenizer
        self.usual = (type(cut).__name__ == "ByteLevel" and cut.use_regex and not cut.add_prefix_space
                      and self.tokenizer.normalizer is None and not any(map(_ONE_WORD.fullmatch, self.special)))
        self.held = 0

    def __missing__(self, word: str) -> bytes:
        if self.usual and _ONE_WORD.fullmatch(word):  # needs no further cutting, which takes longer than the encoding
            found = [x.id for x in self.model.tokenize(word.encode().decode("latin-1").translate(self.shown))]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        self.held += len(word)
        ids = self[word] = np.array(found, dtype="<u4").tobytes()
        return ids

    def split(self, text: str) -> list[str]:
        """The text's words; a text with a special string stays whole, as such strings change how white space is cut."""
        return [text] if any(x in text for x in self.special) else split_words(text, self.usual)

    def encode(self, words: list[str]) -> bytes:
        """Ids of a text that is given as its words."""
        if self.held > MOST_CHARS:
            self.clear()
            self.held = 0
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        return b"".join(self.pieces[np.frombuffer(ids, dtype="<u4")].tolist()).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text with the byte-level vocabulary at ``path``.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty).  Returns for
    each row ``doc_id``, ``ids`` (little-endian 32-bit integers) and ``decoded``.

    Each task splits its texts into the vocabulary's words, encodes every distinct word once and
    puts the ids back by the words' positions.  Decoding looks each id up in the
    vocabulary's table of pieces.  Nothing is shuffled, and the word table has a
    bounded size, so the work grows with the text alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTable(path)
        for batch in batches:
            for at in range(0, batch.num_rows, STEP):
                part = batch.slice(at, STEP)
                ids = [known.encode(known.split(x or "")) for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(known.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(table(spark, folder, "documents"), path).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
