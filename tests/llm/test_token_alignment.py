import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from chemtide.llm.token_alignment import PairIndex, SpacedPieces, aligned_tokens
from chemtide.llm.word_pieces import byte_symbols

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Made-up texts; some hold names of special tokens, odd spaces or characters that no piece spells.
TEXTS = ["The quick brown fox jumps over the lazy dog.", "The quick brown fox, again", "  two  spaces ", " ", "",
         None, "<|endoftext|> and </s> and <0x41>", "a▁b", "tab\tand\nnew line\r\n", "Zürich größer ça été ñandú",
         "漢字とかな 🙂🙂 x", "a" * 3000, "word " * 2000, "\x00 nul", "The quick brown fox jumps over the lazy dog."]


def brute_force(texts):
    """Rows by whole-text encoding and plain loops."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(BYTE_FILE)
    first.encode_special_tokens = True
    second, symbols = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE), byte_symbols()
    counts, docs = Counter(), []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled_a = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                     else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            docs.append(([], [], [], []))
            continue
        ends_a = np.cumsum([len(s) for s in spelled_a]).tolist()
        ends_b = np.cumsum([len(s) for s in spelled_b]).tolist()
        links, groups, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end, i), ends_b.index(end, j)
            links.append((a[x], b[y]))
            groups.append(",".join(map(str, a[i:x + 1])) + "|" + ",".join(map(str, b[j:y + 1])))
            i, j = x + 1, y + 1
        counts.update(links)
        docs.append((a, b, links, groups))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[p] == best[p[1]] for p in links),
             sum(counts[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for a, b, links, groups in docs]


def test_rows_match_whole_text_encoding(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in aligned_tokens(docs, BYTE_FILE, PIECE_FILE).collect()}
    assert [got[i] for i in range(len(TEXTS))] == brute_force(TEXTS)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_text(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = aligned_tokens(docs, BYTE_FILE, PIECE_FILE).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, 0, 0, 0, 0, 0, 0, "") for i in range(len(texts))]


def test_words_give_the_pieces_of_the_whole_text():
    pieces, rng = SpacedPieces(PIECE_FILE), random.Random(3)
    texts = ["".join(rng.choices("  abThe.é\n1<漢", k=rng.randint(1, 30))) for _ in range(3000)]
    for text, ids in zip(texts, pieces.encode(texts)):
        assert np.frombuffer(ids, pieces.kind).tolist() == pieces.model.encode(text), text


def test_index_numbers_every_key_once_and_no_other():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**40, 20_000))
    index = PairIndex(keys)
    assert sorted(index.numbers(keys)) == list(range(len(keys)))
    assert set(index.numbers(np.arange(2**41, 2**41 + 5000))) == {-1}
