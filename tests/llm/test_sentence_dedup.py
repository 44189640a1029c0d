import random
import re

from chemtide.llm import sentence_dedup as S

SCHEMA = "doc_id long, text string"


def sentences(text):
    """``(start, words)`` of each sentence."""
    out, last = [], 0
    for m in re.finditer("[^ \t\n\x0b\x0c\r]+", text):
        ended = not out or out[-1][1][-1][-1] in ".!?" or "\n" in text[last:m.start()]
        if ended:
            out.append((m.start(), []))
        out[-1][1].append(m[0])
        last = m.end()
    return out


def expected(rows):
    """Texts without any sentence of a long enough run, of whatever length, that has occurred before."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        parts, gone = sentences(text), set()
        for k in range(len(parts)):
            for stop in range(k + 1, len(parts) + 1):
                run = tuple(w for p in parts[k:stop] for w in p[1])
                if len(run) < (S.RUN_WORDS if stop - k >= S.RUN_SENTENCES else S.SENTENCE_WORDS):
                    continue
                if run in seen:
                    gone.update(range(k, stop))
                seen.add(run)
        bounds = [p[0] for p in parts] + [len(text)]
        left = "".join(text[bounds[k]:bounds[k + 1]] for k in range(len(parts)) if k not in gone)
        out[doc_id] = left if gone else text
    return out


def test_equals_brute_force(spark):
    rng = random.Random(8)
    sentence = lambda: " ".join(f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 8, 15, 60]))) + rng.choice([".", "!", "\n", "?"])
    shared = [[sentence() for _ in range(rng.randrange(2, 6))] for _ in range(6)]
    rows = []
    for k in range(60):
        own = [[sentence()] for _ in range(rng.randrange(0, 8))] + rng.sample(shared, rng.randrange(0, 3))
        rng.shuffle(own)
        rows.append((k, " ".join(s for part in own for s in part)))
    out = S.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == expected(rows)
    assert sum(r.n_removed for r in out) > 20


def test_copies_with_short_last_sentences_go_whole(spark):
    text = " ".join(f"word{k}" for k in range(40)) + ". Then six more words stand here. And four at last."
    out = {r.doc_id: r.text for r in S.without_repeated_passages(
        spark.createDataFrame([(1, text), (2, text), (3, f"Own start. {text} Own end.")], SCHEMA)).collect()}
    assert out == {1: text, 2: "", 3: "Own start. Own end."}


def test_passages_that_begin_and_end_inside_sentences(spark):
    """A made up passage of 53 words, of which 23 are in whole sentences, goes; two stock lines of 21 words stay."""
    part = lambda name, n: " ".join(f"{name}{k}" for k in range(n))
    whole = f"{part('b', 12)}. {part('c', 11)}. "
    stock = f"{part('s', 11)}. {part('t', 10)}."
    rows = [(k, f"{own} {part('a', 15)}. {whole}{part('d', 15)} {own}. {stock}") for k, own in enumerate(["own", "other"])]
    out = {r.doc_id: r.text for r in S.without_repeated_passages(spark.createDataFrame(
        [*rows, (2, f"Third. {stock}")], SCHEMA)).collect()}
    assert out == {0: rows[0][1], 1: rows[1][1].replace(whole, ""), 2: f"Third. {stock}"}


def test_rows_that_share_only_their_id(spark):
    passage = "This made up passage stands in two rows. " * 2 + "It has more than enough words to count as a run."
    other = "This row has the same id but another text. " + " ".join(f"word{k}" for k in range(60)) + ". It stays whole."
    rows = [(1, passage), (2, f"{passage} End."), (2, other), (2, other)]
    out = [(r.doc_id, r.text) for r in S.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(out) == sorted([(1, passage), (2, "End."), (2, other), (2, other)])


def test_odd_rows_and_clashing_columns(spark):
    passage = "This made up passage stands in several rows. " * 2 + "It has more than enough words to count as a run, and it ends here."
    rows = [(1, f"Own start. {passage} Own end."), (2, f"{passage} Another end."), (3, None), (4, ""), (5, " \n "),
            (6, passage), (None, passage), (7, "Short. Common. Words."), (8, "Short. Common. Words."), (9, "x " * 200_000)]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("doc_id", "'z' as run", "text", "1 as n_removed", "2 as first")
    out = {r.doc_id: r for r in S.without_repeated_passages(df).collect()}
    assert len(out) == len(rows)
    assert out[1].text == rows[0][1] and out[None].text == passage
    assert out[2].text == "Another end." and out[6].text == "" and out[6].n_removed == out[6].n_sentences
    assert all(out[k].text == t for k, t in rows[2:5] + rows[7:])


def test_empty_table(spark):
    assert S.without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
