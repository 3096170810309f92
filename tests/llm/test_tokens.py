"""Encoding, decoding and packing against the tokenizers library, page text and licence notices."""

import os

import numpy as np
import pytest

from tablelearn.llm.bpe import WordTable, encode_documents, split_words
from tablelearn.llm.html_text import extract_text
from tablelearn.llm.licences import find_licences
from tablelearn.llm.packing import WordTokenizer, pack_documents

# Made up to meet every kind of white space, mark and special string.
TEXTS = [None, "", " ", "a  b   c\t\td \n e", "\n\n x", "end  ", "don't STOP'll 12½ ²", "ÄÖ ΑΣ ς İ", "a\x1cb \x85c  d　e",
         "x <|endoftext|> y", "<|startoftext|>", "日本語 テキスト 🙂🙂", "é é", "word " * 9000, "tail"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", None)],
                                 "doc_id long, text string, block string")


def library(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    found = Tokenizer.from_file(path)
    found.no_padding()
    found.no_truncation()
    return path, found


def test_encoding_and_decoding_match_the_library(docs):
    path, known = library("byte_bpe_50k.json")
    rows = encode_documents(docs, path).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = known.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids, text[:40]
        assert row.decoded == known.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), path).count() == 0


def test_packing_holds_every_token_once(docs):
    path, known = library("word_bpe_49k.json")
    rows = pack_documents(docs.filter("doc_id is not null").dropDuplicates(["doc_id"]), path, length=512, windows=2).collect()
    held, sequences = {}, {}
    for row in rows:
        held.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(row.ids) // 4))
    for i, text in enumerate(TEXTS):
        assert sum((ids for _, ids in sorted(held[i])), []) == known.encode(text or "", add_special_tokens=False).ids + [2], text
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512 and end & (end - 1) == 0
    assert pack_documents(docs.limit(0), path).count() == 0


def test_page_text(spark):
    page = ("<title>t</title><nav><a>menu</a></nav><div class='cookie-notice'>ok?</div><article><h1>A &amp; B</h1>"
            "<p>one<br>two <b>bold<p>three &copy<script>x('</p>')</script></article><div id='comments'><p>first!</p></div><footer>f</footer>")
    plain = "<body><div>Site name</div><p>story {}</p><div>All rights reserved</div></body>"
    rows = [(1, "http://a.b/1", page), (2, None, None), (3, "x", ""), (4, "http://a.b/2", "<p>" * 3000 + "deep")]
    rows += [(10 + i, f"http://plain.org/{i}", plain.format(i)) for i in range(8)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\none two bold\nthree ©", 2: "", 3: "", 4: "deep"} | {10 + i: f"story {i}" for i in range(8)}


def test_licence_notices(spark):
    texts = ["Some prose.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "He lost his driving licence.",
             "Plain words only.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.line, r.licence) for r in find_licences(docs).collect()} == {
        (0, 1, "MIT"), (1, 0, "Apache"), (2, 0, "unknown")}
    assert find_licences(docs.limit(0)).count() == 0


def test_white_space_around_special_strings(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    rng = np.random.default_rng(2)
    parts = ["x", "\n", " ", "\xa0", "<|endoftext|>", "word", "\t", "　", "'s"]  # made up for the test
    texts = ["x\n \xa0<|endoftext|>"] + ["".join(rng.choice(parts, rng.integers(0, 9))) for _ in range(3000)]
    found = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == want[r["doc_id"]].ids for r in found)


def test_words_of_every_common_character_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = WordTokenizer(path)
    chars = [chr(x) for x in range(33, 0x250)]
    rng = np.random.default_rng(3)
    texts = chars + [f"a{x}b" for x in chars] + ["".join(rng.choice([*chars, *"abc's_12 " * 40], 9)) for _ in range(5000)]
    want = known.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert known.encode(texts) == [np.array(x.ids, dtype="<u4").tobytes() for x in want]


def test_words_are_shared_whatever_marks_surround_them():
    assert split_words("(one two) it's one, 12two.\n two") == [
        "(", "one", " two", ")", " it", "'s", " one", ",", " 12", "two", ".", "\n", " two"]
    known = WordTable(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("one two", "one two, two; two!"):
        known.encode(known.split(text))
    assert set(known) == {"one", " two", ",", ";", "!"}


@pytest.mark.parametrize("usual", [True, False])
def test_word_table_equals_the_library(usual, tmp_path):
    from tokenizers import Regex, pre_tokenizers

    path, library_one = library("byte_bpe_50k.json")
    if not usual:  # a vocabulary that keeps a mark with the letters after it and cuts numbers
        library_one.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(r"[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        library_one.save(path := str(tmp_path / "other.json"))
    known = WordTable(path)
    assert known.usual == usual
    chars = [chr(x) for x in range(0x2100)]
    rng = np.random.default_rng(5)
    texts = TEXTS[1:] + [f"a{x}b {x}1,{x}" for x in chars] + ["".join(rng.choice([*chars, *"abc's_12 \n" * 900], 9)) for _ in range(5000)]
    for text, want in zip(texts, library_one.encode_batch(texts, add_special_tokens=False)):
        ids = known.encode(known.split(text))
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text[:40]
        assert known.decode(ids) == text


def test_packed_words_share_their_parts():
    path, known = library("word_bpe_49k.json")
    table = WordTokenizer(path)
    texts = ["(One) it's 12", "one, it's; 21", "naïve×2 ж1 1ж,2 жук's x²y"]
    assert table.encode(texts) == [np.array(x.ids, dtype="<u4").tobytes() for x in known.encode_batch(texts, add_special_tokens=False)]
    assert {"one", "it", "'s", "1", "2", "(", ")", ",", ";"} <= set(table)
