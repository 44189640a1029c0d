import random

from hypothesis import given, settings
from hypothesis import strategies as st

from chemtide.llm import toxicity as T
from tests.llm.helpers import distance

DOCS, LABELS = "doc_id long, text string", "doc_id long, toxic int"
words = st.text("abc", min_size=1, max_size=11)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(words, st.booleans(), min_size=1, max_size=6), words)
def test_lexicon_finds_the_nearest_term(terms, word):
    near = []
    for term, stem in terms.items():
        ways = [word[:k] for k in range(len(word) + 1)] if stem else [word]
        edits = min(distance(w, term) for w in ways)
        if edits <= T.edits_allowed(term):
            near.append((edits, term))
    found = T.FuzzyLexicon(terms).find(word)
    assert found == (min(near)[::-1] if near else None)


def made_up_corpus(n=1500):
    """Neutral filler; invented insults, some misspelled, mark the toxic rows. Both are made up for the test."""
    rng = random.Random(4)
    plain = [a + b + c for a in ("ta", "lo", "mi", "re") for b in ("ne", "su", "vo", "ki") for c in ("ral", "den", "pos", "tim")]
    bad = ["grumblefink", "snotwhistle", "dungwaffler"]
    docs, labels = [], []
    for k in range(n):
        text = [rng.choice(plain) for _ in range(rng.randrange(5, 60))]
        toxic = k % 5 == 0
        if toxic:
            term = list(rng.choice(bad))
            if rng.random() < 0.3:
                term[rng.randrange(3, 9)] = rng.choice("xyz")
            text.insert(rng.randrange(len(text)), "".join(term))
        docs.append((k, " ".join(text)))
        labels.append((k, int(toxic)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = made_up_corpus()
    df = spark.createDataFrame(docs, DOCS)
    model = T.learn(df.where(~T.held_out()), spark.createDataFrame(labels, LABELS))
    scored = T.toxicity_scores(df, model, ["doc_id"]).where(T.held_out()).collect()
    assert len(scored) > 200
    assert sum((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in scored) >= 0.98 * len(scored)


def learned(spark, endings):
    """A model of neutral filler with ``endings``, every fifth row toxic, and the scores of its rows."""
    filler = [text for k, text in made_up_corpus()[0] if k % 5]
    df = spark.createDataFrame([(k, f"{text} {end}") for k, (text, end) in enumerate(zip(filler, endings))], DOCS)
    model = T.learn(df, spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(len(endings))], LABELS))
    return model, {r.doc_id: r.score for r in T.toxicity_scores(df, model, ["doc_id"]).collect()}


def test_one_chance_word_is_not_many(spark):
    """Toxic rows use four words of a stem, some clean ones use one. The words are made up for the test."""
    words = [f"zorquab{end}" for end in ("ado", "eno", "iru", "osk", "uly", "arp")]
    endings = [" ".join(random.Random(k).sample(words, 4 if k % 5 == 0 else int(k % 15 == 1))) for k in range(1200)]
    _, scores = learned(spark, endings)
    assert all((score >= 0.3) == (k % 5 == 0) for k, score in scores.items())


def test_ordinary_words_that_start_like_a_term(spark):
    """Of 100 toxic rows 40 hold a term and 5 a word that starts like it, as do 5 of 100 clean ones; all made up."""
    endings = ["zorquabble" if k % 5 == 0 and k // 5 % 20 < 8 else f"zorq{('ado', 'eno', 'iru')[k % 3]}"
               if k // 5 % 20 == 9 else "" for k in range(1200)]
    model, scores = learned(spark, endings)
    assert "zorquabble" in model.terms
    assert all(scores[k] < 0.3 for k, end in enumerate(endings) if k % 5 and end)


def test_a_quotation_weighs_less():
    model = T.Model({"grumblefink": False}, {("grumblefink", 0): 6.0}, -1.5, -4.0)
    seen = T._Seen(T.FuzzyLexicon(model.terms))
    plain, quoted = "you grumblefink go away", 'the word "grumblefink" is listed'
    score = [model.score(T.hits_of(t, seen)) for t in (plain, quoted, "nothing here", None)]
    assert score[0] > score[1] > score[2] == score[3]


def test_odd_rows_and_clashing_columns(spark):
    docs, labels = made_up_corpus()
    df = spark.createDataFrame(docs, DOCS)
    odd = [(None, "grumblefink"), (9001, None), (9002, ""), (9003, "talones " * 100_000 + "grumblefink"), (9003, "tal")]
    extra = spark.createDataFrame(odd, DOCS).selectExpr("*", "0.5d as score", "'x' as term", "1 as toxic")
    kept = T.without_toxic(df.selectExpr("*", "0.5d as score", "'x' as term", "1 as toxic").unionByName(extra),
                           spark.createDataFrame([*labels, (None, 1), (3, None)], LABELS))
    ids = [r.doc_id for r in kept.collect()]
    assert {9001, 9002} <= set(ids) and None not in ids and ids.count(9003) == 1


def test_without_labels_or_rows(spark):
    none, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    model = T.learn(none, labels)
    assert T.toxicity_scores(none, model, ["doc_id"]).count() == 0
    one = T.toxicity_scores(spark.createDataFrame([(1, "a")], DOCS), model, ["doc_id"]).first()
    assert 0 <= one.score < 0.3


def test_long_terms_and_large_lexicons_are_kept_whole(spark):
    # Made-up words without meaning; twelve marked texts hold all of them. Words with the same start share a stem.
    rng = random.Random(9)
    terms = {"".join(rng.choices("bcdfghjklmnpqrstvwxzäöüßéèçñ", k=9)) for _ in range(9000)}
    long = "".join(rng.choices("bcdfghjk", k=70))
    rows = [(" ".join([*terms, long]), 1)] * 12 + [("plain filler words", 0)] * 100
    lexicon = T._lexicon(spark.createDataFrame(rows, "text string, toxic int"), 12, 100)
    found = T.FuzzyLexicon(lexicon)
    assert len(lexicon) > 5000 and all(found.find(t) for t in rng.sample(sorted(terms), 300))
    assert found.find(long) and T._Seen(found)[f'"{long}"'] == found.find(long) and not found.find("filler")
