import os

from hypothesis import given, settings
from hypothesis import strategies as st

from chemtide.llm import word_pieces as W

SCHEMA = "doc_id long, text string"


def greedy(word, pieces):
    """Pieces taken by always cutting off the longest known one; 1 where none fits."""
    rest, count = (*word, W.WORD_END), 0
    while rest:
        size = max((len(p) for p in pieces if rest[:len(p)] == p), default=0)
        if not size:
            return 1
        rest, count = rest[size:], count + 1
    return count


letters = st.lists(st.sampled_from([97, 98, 99]), min_size=1, max_size=5).map(tuple)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(letters, st.booleans()), min_size=1, max_size=12), st.lists(st.sampled_from(b"abcd"), max_size=12))
def test_count_equals_greedy_matching(vocabulary, word):
    pieces = {(*p, W.WORD_END) if closes else p for p, closes in vocabulary}
    assert W.PieceCounter(sorted(pieces)).count(bytes(word)) == greedy(bytes(word), pieces)


def test_counts_of_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = W.read_vocabulary(path)
    counter = W.PieceCounter(pieces)
    rows = [(1, None), (2, ""), (3, "The cat's 42 dogs"), (4, "word " * 50_000), (4, "日本語 ñandú"), (None, "a b")]
    out = W.token_counts(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n_tokens"), path).collect()
    told = sorted((str(r.doc_id), r.n_words, r.n_tokens) for r in out)
    count = lambda *words: sum(counter.count(w.encode()) for w in words)
    assert told == sorted([("1", 0, 0), ("2", 0, 0), ("3", 7, count("the", "cat", "'", "s", "4", "2", "dogs")),
                           ("4", 50_000, 50_000 * count("word")), ("4", 2, count("日本語", "ñandú")), ("None", 2, count("a", "b"))])
    assert W.token_counts(spark.createDataFrame([], SCHEMA), path).count() == 0


def test_common_words_are_one_piece():
    counter = W.PieceCounter(W.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    assert [counter.count(w) for w in (b"the", b"house", b"water")] == [1, 1, 1]
