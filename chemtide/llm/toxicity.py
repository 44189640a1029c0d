"""Toxicity scores from a learned lexicon, found also where its terms are misspelled.

The lexicon holds words and word stems that labelled toxic documents use and
clean ones hardly do. Its trie, walked together with a Levenshtein automaton,
recognises every word within a few edits of a term in one pass over the word's
letters. Each term found weighs what the labelled documents say about such hits:
how far the words are from the term, how often they occur in the text, and whether
the words around them mark a quotation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chemtide.llm.store import saved
from chemtide.llm.words import mixed, run_hashes, text_slices, words_of
from chemtide.sources.tables import read_table

LABELLED_ROWS = 40_000
#: Whole words of any length can become terms, and the first letters of words up to this many.
STEM_LETTERS = 64
#: Natural logarithm of how much likelier a term's counts must be than chance; above that of the number of stems.
EVIDENCE = 16
SKETCHES = 8
CONTEXT_WORDS = 8
QUOTED_WEIGHT = 0.5
#: Hits of a term in one text are told apart up to this number; more count as this many.
MOST_TIMES = 3
#: Log likelihood ratio from which a hit counts; weaker ones are ordinary words that resemble a term.
STRONG = 2.0
CACHED_WORDS = 300_000
_EDGES = " \t\r\n.,;:!?\"'()[]{}<>«»“”„‘’…*_-#%&$"
_OPENING, _CLOSING = "\"“„«‘", "\"”“»’"


def edits_allowed(term: str) -> int:
    """Misspellings that still count: none in short terms, two in long ones."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class FuzzyLexicon:
    """Deterministic automaton of a trie under edits, built as words need it.

    A state is the set of ``(trie node, edits so far)`` that the letters read can
    have led to. ``terms`` maps a term to True if it is a stem, which any letters
    may follow.
    """

    def __init__(self, terms: dict[str, bool]):
        self.terms = terms
        self.next: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.room = [0]
        for term in sorted(terms):
            node = 0
            for letter in term:
                self.room[node] = max(self.room[node], edits_allowed(term))
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.ends.append(None)
                    self.room.append(0)
                node = self.next[node][letter]
            self.ends[node] = term
            self.room[node] = max(self.room[node], edits_allowed(term))
        # What follows a stem leads to a node of its own, which no longer term goes through.
        self.after: dict[int, int] = {}
        for node in [n for n, term in enumerate(self.ends) if term and terms[term]]:
            self.after[node] = self.after[len(self.next)] = len(self.next)
            self.next.append({})
            self.ends.append(self.ends[node])
            self.room.append(edits_allowed(self.ends[node]))
        self.states: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.start = self._state({(0, 0): None})

    def _state(self, places) -> int:
        """Number of the state of ``places`` and all that missing letters lead to."""
        best: dict[int, int] = {}
        todo = list(places)
        while todo:
            node, edits = todo.pop()
            if edits > self.room[node] or best.get(node, 9) <= edits:
                continue
            best[node] = edits
            todo += [(child, edits + 1) for child in self.next[node].values()]
        key = frozenset(best.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        places = []
        for node, edits in self.sets[state]:
            if letter in self.next[node]:
                places.append((self.next[node][letter], edits))
            places.append((node, edits + 1))
            places += [(child, edits + 1) for child in self.next[node].values()]
            if node in self.after:
                places.append((self.after[node], edits))
        found = self.moves[state][letter] = self._state(places)
        return found

    def find(self, word: str) -> tuple[str, int] | None:
        """The term nearest to ``word`` and its distance, if it is near enough."""
        state, moves = self.start, self.moves
        for letter in word:
            following = moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if not self.sets[state]:
                return None
        found = [(edits, self.ends[node]) for node, edits in self.sets[state]
                 if self.ends[node] and edits <= edits_allowed(self.ends[node])]
        return min(found)[::-1] if found else None


class _Seen(dict):
    """Terms of words as they stand in a text, kept for words that come again."""

    def __init__(self, lexicon: FuzzyLexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str):
        found = self.lexicon.find(word.strip(_EDGES))
        if len(word) <= STEM_LETTERS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found


def _quoted(words: list[str], at: int) -> bool:
    """Whether a quotation opens shortly before word ``at`` and closes shortly after it."""
    before = words[max(0, at - CONTEXT_WORDS):at + 1]
    after = words[at:at + CONTEXT_WORDS + 1]
    return any(w[0] in _OPENING for w in before) and any(
        w.rstrip(".,;:!?")[-1:] in _CLOSING for w in after if w.rstrip(".,;:!?"))


def hits_of(text: str | None, seen: _Seen) -> set[tuple[str, int, int, bool]]:
    """``(term, edits, times, quoted)`` of the terms in a whole text; ``quoted`` if all their hits are."""
    words = (text or "").lower().split()
    places = defaultdict(list)
    for k, w in enumerate(words):
        if hit := seen[w]:
            places[hit].append(k)
    return {(*hit, min(len(at), MOST_TIMES), all(_quoted(words, k) for k in at)) for hit, at in places.items()}


class Model(NamedTuple):
    terms: dict[str, bool]
    weights: dict[tuple, float]
    prior: float
    without: float

    def weight(self, term: str, edits: int, times: int) -> float:
        """What ``times`` hits say, or any number of them where no labelled document has that many.

        A misspelling that no labelled document shows counts as part of the term itself.
        """
        if (term, edits) not in self.weights:
            return self.weight(term, 0, times) / (1 + edits) if edits else 0.0
        return self.weights.get((term, edits, times), self.weights[term, edits])

    def score(self, hits) -> float:
        """Probability of the toxic label."""
        values = sorted((self.weight(term, edits, times) * (QUOTED_WEIGHT if quoted else 1.0)
                         for term, edits, times, quoted in hits), reverse=True)
        strong = [v for v in values if v > STRONG]
        x = self.prior + strong[0] + math.log(len(strong)) if strong else self.without
        return 1 / (1 + math.exp(-max(-40.0, min(40.0, x))))


def _sketches(batches):
    """``SKETCHES`` min-hashes of each text's runs of three words."""
    seeds = np.arange(1, SKETCHES + 1, dtype=np.uint64)
    for batch in batches:
        keys = []
        for lo, hi in text_slices(batch.column(1)):
            words = words_of(batch.column(1).slice(lo, hi - lo))
            for a, b in zip(words.first[:-1], words.first[1:]):
                runs = run_hashes(words.hash[a:b], min(3, max(1, b - a)))
                keys.append([int(mixed(runs + s).min() >> np.uint64(1)) for s in seeds] if len(runs) else [0] * SKETCHES)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "keys"])


def unlike(labelled: DataFrame) -> DataFrame:
    """``labelled`` without copies and most near copies, whose shared words would pass for evidence."""
    kind = labelled.schema["doc_id"].dataType.simpleString()
    left = labelled.select("doc_id", "text").mapInArrow(_sketches, f"doc_id {kind}, keys array<long>")
    for k in range(SKETCHES):
        left = left.groupBy(F.col("keys")[k]).agg(F.min(F.struct("doc_id", "keys")).alias("row")).select("row.*")
    return labelled.join(left.select("doc_id"), "doc_id", "left_semi")


def _distinct_words(batches):
    for batch in batches:
        words, toxic = [], []
        for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
            own = {w.strip(_EDGES) for w in (text.as_py() or "").lower().split()} - {""}
            words += own
            toxic += [label] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(toxic, pa.int32())], ["word", "toxic"])


def _lexicon(labelled: DataFrame, toxic: int, clean: int) -> dict[str, bool]:
    """Words of three letters or more, and stems of up to ``STEM_LETTERS``, that mark toxic documents; True for stems."""
    if not toxic or not clean:
        return {}
    words = labelled.mapInArrow(_distinct_words, "word string, toxic int").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    starts = words.withColumn("length", F.explode(F.expr(
        f"array_distinct(concat(sequence(3, greatest(3, least({STEM_LETTERS}, length(word)))), array(length(word))))"))).where(
        "length between 3 and length(word)").groupBy(F.expr("left(word, length)").alias("term")).agg(
            F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("kinds"))
    ratio = (F.col("bad") + 0.5) / (toxic + 1) / ((F.col("good") + 0.5) / (clean + 1))
    both, share = F.col("bad") + F.col("good"), toxic / max(toxic + clean, 1)
    evidence = F.col("bad") * F.log(F.col("bad") / both / share) + F.when(
        F.col("good") > 0, F.col("good") * F.log(F.col("good") / both / (1 - share))).otherwise(0)
    rows = starts.withColumn("evidence", evidence).where((F.col("bad") > 0) & (ratio >= 8) & (evidence >= EVIDENCE)).collect()
    found = {r.term: (r.bad, r.evidence, r.kinds) for r in rows}
    # of stems with equal counts the longest; of nested ones the one with most evidence, so that
    # a start that ordinary words share does not take the place of the term itself
    closed = found.keys() - {u[:-1] for u in found if u[:-1] in found and found[u][0] >= 0.9 * found[u[:-1]][0]}
    taken, starts_taken = {}, set()
    for t in sorted(closed, key=lambda t: (-found[t][1], t)):
        own = {t[:k] for k in range(3, len(t) + 1)}
        if t not in starts_taken and not any(start in taken for start in own):
            taken[t] = found[t][2] >= 2 or len(t) == STEM_LETTERS
            starts_taken |= own
    return taken


def _found(lexicon: FuzzyLexicon):
    def run(batches):
        seen = _Seen(lexicon)
        for batch in batches:
            terms, edits, times, toxic = [], [], [], []
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                for term, e, n, _ in hits_of(text.as_py(), seen) or {("", 0, 0, False)}:
                    terms.append(term)
                    edits.append(e)
                    times.append(n)
                    toxic.append(label)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.string()), pa.array(edits, pa.int32()), pa.array(times, pa.int32()),
                 pa.array(toxic, pa.int32())], ["term", "edits", "times", "toxic"])
    return run


def learn(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> Model:
    """A model from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    About ``most`` labelled documents are used, chosen by a hash of their id.
    Rows without an id or a label do not count, and copies count once.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, most / max(labels.count(), 1))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = saved(docs.select("doc_id", "text").join(labels, "doc_id"), "labelled")
    labelled = saved(unlike(labelled).select("text", F.col("toxic").cast("int").alias("toxic")).repartition(
        docs.sparkSession.sparkContext.defaultParallelism), "labelled")
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    terms = _lexicon(labelled, toxic, clean)
    rows = labelled.mapInArrow(_found(FuzzyLexicon(terms)), "term string, edits int, times int, toxic int").groupBy(
        "term", "edits", "times").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).collect()
    known: dict = defaultdict(lambda: (0, 0))
    for r in rows:
        bad, good = known[r.term, r.edits]
        known[r.term, r.edits] = bad + r.bad, good + r.good

    def weight(bad, good, trust=(0.5, 0.5)):
        return math.log((bad + trust[0]) / (toxic + 1) / ((good + trust[1]) / (clean + 1)))

    def shares(bad, good):
        return (bad + 0.5) / (bad + good + 1), (good + 0.5) / (bad + good + 1)

    weights = {k: weight(*v) for k, v in known.items() if k[0]}
    # rare numbers of hits lean on the term's documents as a whole
    weights |= {(r.term, r.edits, r.times): weight(r.bad, r.good, shares(*known[r.term, r.edits])) for r in rows if r.term}
    prior = math.log((toxic + 0.1) / (clean + 0.9))
    without = prior + (weight(*known["", 0]) if toxic and clean else 0.0)
    return Model(terms, weights, prior, without)


def _scored(model: Model, names: list[str]):
    lexicon = FuzzyLexicon(model.terms)

    def run(batches):
        seen = _Seen(lexicon)
        for batch in batches:
            scores = [model.score(hits_of(text.as_py(), seen)) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores, pa.float64())], [*names, "score"])
    return run


def toxicity_scores(docs: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``score``; a null or empty text scores as one without hits."""
    rows = docs.select(F.col("text").alias("_scored"), *keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:])
    return rows.mapInArrow(_scored(model, keep), f"{schema}, score double")


def held_out() -> Column:
    """Documents that no model learns from: those whose id has a checksum of 2 modulo 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more."""
    model = learn(docs.where(~held_out()), labels)
    columns = [c for c in docs.columns if c != "score"]
    return toxicity_scores(docs, model, columns).where(F.col("score") < threshold).select(columns)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from ``labels`` outside the held-out part."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs.where(~held_out()), read_table(spark, data_dir, "labels"))
    return toxicity_scores(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
