"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.bpe import DIGITS, LETTERS, MARKS, SHORT_FORMS, byte_characters
from tablelearn.llm.common import table, written

LENGTH = 4096
#: Windows that a partition keeps open at a time.
OPEN_WINDOWS = 16
#: Leftover windows that one merge task packs together.
MERGE_WINDOWS = 128
#: Words whose ids a task remembers; beyond that it starts anew.
CACHED_WORDS = 500_000
#: Documents that are encoded together.
TOGETHER = 256
#: Characters that Python's split() takes for white space but the tokenizer's pattern does not.
_OTHER_SPACE = re.compile("[\x1c-\x1f]")
# The tokenizer cuts words between letters, digits and marks, and numbers into digits.
_PART = re.compile(f"{SHORT_FORMS}|[{LETTERS}]+|[{DIGITS}]|[{MARKS}]+")
# A part beside any other character stays with the rest of its word.
_PARTS = re.compile(f"{SHORT_FORMS}|[{LETTERS}]+(?![^{DIGITS}{MARKS}])|[{DIGITS}]|[{MARKS}]+(?![^{LETTERS}{DIGITS}])|.+", re.DOTALL)

_PIECES = "doc_id long, start long, ids binary, doc_tokens long, window long, offset long, full boolean"


class WordTokenizer(dict):
    """Ids of lower-cased, space-free word vocabularies; each distinct word is encoded when first looked up.

    Such a tokenizer drops white space and never joins across it, so a text's
    ids are those of its words in turn.  Texts holding a special token's string
    or an unusual separator go through the tokenizer whole.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.model, self.shown = self.tokenizer.model, byte_characters()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if _PART.fullmatch(word):  # the model alone takes less time than the tokenizer, which would look for cuts
            shown = word if word.isascii() else word.encode().decode("latin-1").translate(self.shown)
            ids = np.array([x.id for x in self.model.tokenize(shown)], dtype="<u4").tobytes()
        else:
            parts = _PARTS.findall(word)
            ids = b"".join(map(self.__getitem__, parts)) if len(parts) > 1 else self._whole(word)
        self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return [self._whole(text) if any(x in text for x in self.special) or _OTHER_SPACE.search(text) or "Σ" in text
                else b"".join(map(self.__getitem__, unicodedata.normalize("NFC", text).lower().split())) for text in texts]


class Packer:
    """Keeps a fixed number of windows open and places each piece where it fits best."""

    def __init__(self, first: int, length: int, windows: int):
        self.next, self.length, self.limit = first, length, windows
        self.open: dict[int, int] = {}  # window -> tokens it holds
        self.held: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def _put(self, window: int, piece: tuple, size: int) -> None:
        doc, start, ids, total = piece
        filled = self.open.setdefault(window, 0)
        self.held.setdefault(window, []).append((doc, start, ids[:4 * size], total, window, filled))
        self.open[window] += size
        if self.open[window] == self.length:
            self.done += [(*x, True) for x in self.held.pop(window)]
            del self.open[window]

    def _new(self) -> int:
        self.next += 1
        return self.next - 1

    def add(self, doc: int | None, start: int, ids: bytes, total: int) -> None:
        """Place one run of ids; it is cut only where it is longer than a window or fits into none."""
        while ids:
            size = len(ids) // 4
            fits = [(self.length - held, w) for w, held in self.open.items() if self.length - held >= size]
            if size >= self.length:
                size, window = self.length, self._new()
            elif fits:
                window = min(fits)[1]
            elif len(self.open) < self.limit:
                window = self._new()
            else:  # the fullest window takes the head and is complete
                room, window = min((self.length - held, w) for w, held in self.open.items())
                size = room
            self._put(window, (doc, start, ids, total), size)
            start, ids = start + size, ids[4 * size:]

    def flush(self) -> list[tuple]:
        done, self.done = self.done, []
        return done

    def rest(self) -> list[tuple]:
        return [(*x, False) for pieces in self.held.values() for x in pieces]


def _frame(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    columns = list(zip(*pieces)) or [[]] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["doc_id", "start", "ids", "doc_tokens", "window", "offset", "full"])


def _merge(level: int, length: int, windows: int, last: bool):
    """Pack a group of leftover windows again; the last group leaves none open."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        packer = Packer((level << 56) + (int(group["part"].iloc[0]) << 24), length, windows)
        group = group.sort_values(["window", "offset"])
        items = [(None if pd.isna(d) else int(d), int(s), i, int(t)) for d, s, i, t in
                 zip(group["doc_id"], group["start"], group["ids"], group["doc_tokens"])]
        if not last:
            for item in sorted(items, key=lambda x: -len(x[2])):
                packer.add(*item)
            found = packer.flush() + packer.rest()
        else:
            left, found = sum(len(x[2]) // 4 for x in items), []
            window, room, held = packer.next, 0, 0
            for doc, start, ids, total in items:
                while ids:
                    if not room:  # the next full sequence, or the largest power of two that the rest fills
                        window, held = window + 1, 0
                        room = length if left >= length else 1 << (left.bit_length() - 1)
                    size = min(room, len(ids) // 4)
                    found.append((doc, start, ids[:4 * size], total, window, held, True))
                    start, ids, held, room, left = start + size, ids[4 * size:], held + size, room - size, left - size
        return _frame(found).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = LENGTH,
                   windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack every document's ids, followed by ``end_id``, into sequences of ``length`` tokens.

    ``docs`` needs ``doc_id`` and ``text`` (null counts as empty).  Returns one
    row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Each partition keeps ``windows`` sequences
    open.  What they still hold at the end is packed again in groups of bounded
    size, and the very last rest becomes sequences of power-of-two lengths, so
    no sequence has padding.  Rows that repeat a doc_id are packed each.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordTokenizer(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId() << 32, length, windows)
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                part = batch.slice(at, TOGETHER)
                texts = [x or "" for x in part.column("text").to_pylist()]
                for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts)):
                    packer.add(doc, 0, ids + end, len(ids) // 4 + 1)
                    if len(packer.done) > 4000:
                        yield _frame(packer.flush())
        yield _frame(packer.flush() + packer.rest())

    pieces = written(docs.select("doc_id", "text").mapInArrow(pack, _PIECES), "packed")
    full, left, level = [pieces.filter("full")], pieces.filter("not full"), 1
    while True:
        count = left.select("window").distinct().count()
        groups = -(-count // MERGE_WINDOWS)
        part = F.pmod(F.xxhash64("window"), F.lit(max(groups, 1))).alias("part")
        merged = written(left.select("*", part).groupBy("part").applyInPandas(
            _merge(level, length, windows, groups <= 1), _PIECES), "merged")
        full.append(merged.filter("full"))
        if groups <= 1:
            break
        left, level = merged.filter("not full"), level + 1
    out = full[0]
    for more in full[1:]:
        out = out.union(more)
    return out.select("doc_id", "start", "ids", "doc_tokens", F.col("window").alias("sequence_id"), "offset")


def packed_ids(docs: DataFrame) -> DataFrame:
    """Each piece of ``docs`` in the training sequences: its token ids, where they lie, and their number and checksum."""
    pieces = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences, with a checksum of every piece's ids."""
    return packed_ids(table(spark, folder, "documents")).drop("ids")
