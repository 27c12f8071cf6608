"""Token counts and packed pieces against the tokenizers library itself."""

import gc
import os
import weakref
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm.packing import difference, document_pieces, pack, pack_texts, windows_of
from paddock.llm.storage import stored
from paddock.llm.text import WordCache
from paddock.llm.token_counts import token_count

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabularies")
ODD = ["", None, "a" * 3001, "<|endoftext|>x<|endoftext|>  <|ENDOFTEXT|>", " \n\n  a  b\t\tc it's IT'S", "日本語のテキスト" * 40,
       "🎉👨‍👩‍👧 ñandú", "1234567 ½²", "\x00 a\x1cb \x1d", "=-" * 300, "é  x", "ΑΣ ΟΔΟΣ İI"]


def texts(rng):
    pieces = ["a", "b", " ", "é", "\n", "'s", "1", "#", "中", "<|endoftext|>", "Σ", "\x85", "  ", "The", "ing"]
    return ODD + ODD[:3] + ["".join(rng.choices(pieces, k=rng.randrange(150))) for _ in range(150)]


def test_token_counts_equal_the_library(spark, documents, rng):
    path, wanted = os.path.join(FOLDER, "byte_bpe_50k.json"), texts(rng)
    library = Tokenizer.from_file(path)
    docs = documents(wanted)
    got = {r["doc_id"]: r["n"] for r in docs.withColumn("n", token_count(spark, "text", path)).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(wanted)}
    assert docs.limit(0).withColumn("n", token_count(spark, "text", path)).collect() == []


def test_pieces_cover_every_id_once_and_windows_are_gapless(documents, rng):
    path, wanted, capacity = os.path.join(FOLDER, "word_bpe_49k.json"), texts(rng), 64
    library = Tokenizer.from_file(path)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(wanted)}
    rows = pack_texts(documents(wanted), path, capacity).collect()
    for doc_id, expected in ids.items():
        place = 0
        for row in sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]):
            piece = np.array(expected[row["start"]:row["start"] + row["length"]], "<u4")
            assert row["ids"] == piece.tolist()
            assert (row["start"], row["ids_crc32"], row["doc_tokens"]) == (place, zlib.crc32(piece), len(expected))
            place += row["length"]
        assert place == len(expected)
    windows = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == windows.get(row["sequence_id"], 0)
        windows[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(windows.values()) <= capacity
    assert sum(windows.values()) > 0.9 * capacity * len(windows)
    assert pack_texts(documents(["x"]).limit(0), path).collect() == []


def test_repeated_documents_keep_their_own_pieces(documents):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    pieces = stored(document_pieces(documents([(5, "one two"), (5, "one two"), (None, None)]), path))
    rows = pack(pieces).collect()
    assert sorted(len(r["ids"]) for r in rows) == [1, 3, 3]
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 3


def test_differencing_balances_and_adds_windows():
    lengths = np.array([8, 7, 6, 5, 4])
    assert np.bincount(difference(lengths, 2), lengths).tolist() in ([14, 16], [16, 14])
    window = windows_of(np.array([6, 6, 6]), 10)
    assert np.bincount(window).tolist() == [1, 1, 1]


def test_a_forgotten_cache_leaves_memory_at_once():
    class Word(str):
        pass

    cache = WordCache(lambda words: np.array([[len(w)] for w in words]), limit=1)
    words = [Word("one"), Word("three")]
    held = weakref.ref(words[0])
    gc.disable()
    try:
        assert cache.lookup(words).tolist() == [[3], [5]]
        words.clear()
        assert cache.lookup(["four", "four"]).tolist() == [[4], [4]]
        assert held() is None
    finally:
        gc.enable()
