"""Encoding, decoding, token files and token counts against the tokenizer libraries and plain programs."""

import os
import random
from itertools import accumulate

import numpy as np
import pytest
from corpus_texts import ODD_TEXTS, make_docs, sentence
from tokenizers import Tokenizer

from panelcast.llm.bpe import PairTable, WordEncoder, decode_texts, encode_texts, merge_pairs
from panelcast.llm.token_counts import WORD_START, WordCounter, count_tokens, cut_words, spell_word
from panelcast.llm.token_files import BLOCK_IDS, pack_ids, read_token_files, unpack_ids, write_token_files
from panelcast.sources.storage import new_run_root

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_ENDS, BYTES, PIECES = (os.path.join(FOLDER, f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))


def texts():
    rng = random.Random(2)
    special = ["a <|endoftext|> b", "a  <|endoftext|><|startoftext|>", "<|endof", "<|startoftext|>"]
    marks = ["it's I'LL we've 1234 ½ ²", "ΣΑΣ Σ İstanbul ǅ", "e\u0301 \u0301x", "a\x85b\u2003c\u200bd", "tab\t\tend  ", "  two  \n\n three", "snake_case-x"]
    return [*ODD_TEXTS, *special, *marks, *[sentence(rng, 30) for _ in range(10)], "long" * 3000]


def test_ids_and_decoded_text_equal_the_librarys(make_docs):
    library = Tokenizer.from_file(WORD_ENDS)
    rows = decode_texts(encode_texts(make_docs(texts()), WORD_ENDS), WORD_ENDS).collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.text
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert len(rows) == len(texts())


def test_merges_equal_repeated_scanning():
    rng = random.Random(4)
    pairs = [(a, b) for a in range(12) for b in range(12)]
    rng.shuffle(pairs)
    merges = {pair: (rank, rng.randrange(12)) for rank, pair in enumerate(pairs[:70])}
    words, expected = [], []
    for _ in range(300):
        ids = [rng.randrange(12) for _ in range(rng.randrange(90))]
        plain = list(ids)
        while found := min(((merges[p][0], i) for i, p in enumerate(zip(plain, plain[1:])) if p in merges), default=None):
            i = found[1]
            plain[i : i + 2] = [merges[plain[i], plain[i + 1]][1]]
        assert merge_pairs(list(ids), merges) == plain
        words.append(ids)
        expected.append(np.array(plain, "<u4").tobytes())
    words, expected = [w for w in words if w], [e for e in expected if e]
    assert PairTable(merges).merge_words(np.concatenate(words), np.array([len(w) for w in words])) == expected


def test_texts_encode_alike_after_the_remembered_words_are_dropped(monkeypatch):
    encoder = WordEncoder(WORD_ENDS)
    plain = [t or "" for t in texts()]
    whole = encoder.encode(plain)
    monkeypatch.setattr("panelcast.llm.bpe.REMEMBERED_WORDS", 5)
    assert [encoder.encode([t])[0] for t in plain] == whole
    assert encoder.encode([]) == []


@pytest.mark.parametrize("size", [0, 1, BLOCK_IDS - 1, BLOCK_IDS, 3 * BLOCK_IDS + 5])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**32])
def test_packed_ids_come_back(size, top):
    rng = np.random.default_rng(size)
    ids = (rng.integers(0, top, size) * (rng.random(size) < 0.5)).astype(np.uint32)
    ids[::97] = top - 1
    payload, starts = pack_ids(ids)
    assert np.array_equal(unpack_ids(payload, starts, 0, size), ids)
    for first, last in ((0, size // 2), (size // 3, size), (size // 2, size // 2)):
        assert np.array_equal(unpack_ids(payload, starts, first, last), ids[first:last])


def test_token_files_hold_all_documents_in_id_order(spark, make_docs):
    path = new_run_root(spark, "test_token_files") + "/files"
    write_token_files(make_docs(texts()), path, BYTES, end_id=2)
    library = Tokenizer.from_file(BYTES)
    expected = [[*library.encode(t or "", add_special_tokens=False).ids, 2] for t in texts()]
    got = sorted(read_token_files(spark, path).collect())
    assert [np.frombuffer(r.token_ids, "<u4").tolist() for r in got] == expected
    assert [r.start for r in got] == [0, *accumulate(map(len, expected))][:-1]


def test_token_files_of_an_empty_table(spark, make_docs):
    path = new_run_root(spark, "test_token_files") + "/empty"
    write_token_files(make_docs([]), path, BYTES, end_id=2)
    assert read_token_files(spark, path).count() == 0


def best_count(counter, text):
    table = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        size = len(text[end - 1].encode())
        ways = [(table[end - 1][0] + size * counter.rarest, table[end - 1][1] - size)]
        ways += [(table[s][0] + counter.scores[text[s:end]], table[s][1] - 1) for s in range(max(0, end - counter.longest), end) if text[s:end] in counter.scores]
        table.append(max(ways))
    return -table[-1][1]


def test_word_counts_equal_the_best_segmentation():
    counter = WordCounter(PIECES)
    words = {"the", "there", "therefore", "thereupon", "中文", "🙂", "x" * 200, "lantern12", "Ünï"}
    counter.count([sorted(words)])
    assert dict(counter) == {w: best_count(counter, WORD_START + w) for w in words}


def test_white_space_is_counted():
    counter = WordCounter(PIECES)
    blanks = ["a\nb", " a", "  a  ", "\n\n\n", "    ", "if x:\n        return  y;\r\n\n\tz \n end", "a \t b\t\tc", " \n", "a▁b \u3000c"]
    for text in [*blanks, *[t for t in texts() if t and len(t) < 9000]]:
        words, whole = cut_words(text), WORD_START + text.replace(" ", WORD_START)
        assert "".join(map(spell_word, words)) == whole
        assert counter.count([words]) == [best_count(counter, whole)], text
    assert counter.count([cut_words(t) for t in ("", "\n\n\n", "a\nb")]) == [0, 4, 3]


def test_word_counts_stay_right_when_remembered_words_are_dropped(monkeypatch):
    batches = [[["the", "there"], ["moon"]], [["the", "sun"], []], [["there", "the", "there"]]]
    expected = [WordCounter(PIECES).count(b) for b in batches]
    monkeypatch.setattr("panelcast.llm.token_counts.REMEMBERED_WORDS", 1)
    counter = WordCounter(PIECES)
    assert [counter.count(b) for b in batches] == expected


def test_token_counts_of_odd_rows(make_docs):
    got = {r.doc_id: r for r in count_tokens(make_docs(ODD_TEXTS), PIECES).collect()}
    assert [got[i].n_words for i in range(len(ODD_TEXTS))] == [len((t or "").split()) for t in ODD_TEXTS]
    assert all((got[i].n_tokens > 0) == bool(t) for i, t in enumerate(ODD_TEXTS))
    assert count_tokens(make_docs([]), PIECES).count() == 0
