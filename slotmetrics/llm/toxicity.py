"""Toxic documents: insults and slurs, also misspelled ones, weighed by how they are used.

The words that mark toxic documents are learned from labelled ones. They form a trie, which is
intersected with a Levenshtein automaton, so each word of a text is compared with all of them in one
walk. What stands around a match tells a quoted insult from an abusive one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmetrics.session import cut_lineage

_WORD = re.compile(r"[^\W_]+")
_WINDOW = 60
# A quotation mark that is still open before a term, and one that closes it.
_OPENED = re.compile(r"""(?:^|[\s(])["'“„«‘][^"”»\n]*$""")
_CLOSED = re.compile(r"""^[^"“„«\n]*["'”“»’]""")
# Words that report a term rather than use it.
_REPORTED = re.compile(r"\b(?:called|insult|insults|quote|quoted|said|says|slur|slurs|term|word|wrote)\W+(?:\w+\W+){0,3}$", re.IGNORECASE)
_LONGEST_STEM = 12
_HITS = "array<struct<start: int, length: int, term: string, weight: double, edits: int, quoted: boolean>>"
_HITS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("term", pa.string()), ("weight", pa.float64()), ("edits", pa.int32()), ("quoted", pa.bool_())]))


@dataclass(frozen=True)
class Term:
    """A word, or the first letters of many words (``stem``), and its log odds of being in a toxic document."""

    text: str
    stem: bool
    weight: float

    @property
    def edits(self) -> int:
        """How many letters may be wrong: one in a whole word of five letters or more."""
        return int(not self.stem and len(self.text) >= 5)


class _State:
    """Trie nodes that the letters so far can have led to, with the least number of edits for each."""

    def __init__(self, nodes: dict[int, int], terms: list[dict[bool, Term]]) -> None:
        self.nodes = nodes
        self.after: dict[str, _State] = {}
        ended = {stem: [(edits, -term.weight, term.text, term) for node, edits in nodes.items() if (term := terms[node].get(stem)) and edits <= term.edits] for stem in (False, True)}
        self.word, self.stem = ((min(ended[stem])[3], min(ended[stem])[0]) if ended[stem] else None for stem in (False, True))


class Lexicon:
    """A trie of terms, intersected with the automaton of all words at most one edit away.

    The states of the intersection are worked out when a word first needs them, and then kept, so a
    word takes one step per letter, and most words leave the trie after a few.
    """

    def __init__(self, terms: list[Term]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.terms: list[dict[bool, Term]] = [{}]
        for term in terms:
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.terms.append({})
                node = self.children[node][letter]
            self.terms[node][term.stem] = term
        self.letters = {letter: letter for term in terms for letter in term.text}
        self.most = max((term.edits for term in terms), default=0)
        self.states: dict[frozenset, _State] = {}
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> _State:
        """Adds the nodes that are reached where the word lacks letters of a term."""
        waiting = list(nodes.items())
        for node, edits in waiting:
            for child in self.children[node].values():
                if edits < self.most and nodes.get(child, self.most + 1) > edits + 1:
                    nodes[child] = edits + 1
                    waiting.append((child, edits + 1))
        return self.states.setdefault(frozenset(nodes.items()), _State(nodes, self.terms))

    def _step(self, state: _State, letter: str) -> _State:
        nodes: dict[int, int] = {}
        for node, edits in state.nodes.items():
            right_or_wrong = [(child, edits + (own != letter)) for own, child in self.children[node].items()]
            for reached, cost in [*right_or_wrong, (node, edits + 1)]:
                if cost < nodes.get(reached, self.most + 1):
                    nodes[reached] = cost
        return self._state(nodes)

    def match(self, word: str) -> tuple[Term, int] | None:
        """The term that a word stands for, and how many letters are wrong."""
        state, stem = self.start, None
        for letter in word:
            letter = self.letters.get(letter, "")
            after = state.after.get(letter)
            if after is None:
                after = state.after[letter] = self._step(state, letter)
            state = after
            if not state.nodes:
                return stem
            stem = state.stem or stem
        return state.word or stem

    def hits(self, text: str) -> tuple[int, list[dict]]:
        """How many words a text has, and where terms stand in it."""
        words = _WORD.findall(text)
        matched = {word: found for word in set(words) if (found := self.match(word.lower()))}
        found = []
        for place in _WORD.finditer(text) if matched else ():
            if place[0] in matched:
                term, edits = matched[place[0]]
                before, behind = text[max(0, place.start() - _WINDOW) : place.start()], text[place.end() : place.end() + _WINDOW]
                quoted = bool(_OPENED.search(before) and _CLOSED.search(behind) or _REPORTED.search(before))
                found.append(dict(start=place.start(), length=len(place[0]), term=term.text, weight=term.weight, edits=edits, quoted=quoted))
        return len(words), found


def learn_terms(labelled: DataFrame, most: int = 300, evidence: float = 30.0) -> list[Term]:
    """The words and stems that toxic documents hold far more often than others.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). Candidates are ranked by the likelihood ratio
    of their share in both kinds; of those that contain each other the best stays. ``evidence``
    is the least such ratio, high enough for the very many candidates.
    """
    of_kind = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = of_kind.get(1, 0), of_kind.get(0, 0)
    if not toxic or not clean:
        return []
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}]+)"), 1))
    stems = F.flatten(F.transform("words", lambda w: F.transform(F.sequence(F.lit(3), F.greatest(F.lit(3), F.least(F.lit(_LONGEST_STEM), F.length(w)))), lambda n: F.left(w, n))))
    whole = F.transform("words", lambda w: F.concat(w, F.lit(" ")))
    parts = labelled.select("toxic", words.alias("words")).select("toxic", F.explode(F.array_distinct(F.concat(stems, whole))).alias("part"))
    counts = parts.where(F.length("part") > 3).groupBy("part").agg(F.sum("toxic").alias("a"), F.count("*").alias("found"))
    log = lambda count, expected: F.when(count > 0, count * F.ln(count / expected)).otherwise(0.0)
    share, a, b = F.col("found") / (toxic + clean), F.col("a"), F.col("found") - F.col("a")
    ratio = 2 * (log(a, toxic * share) + log(b, clean * share) + log(toxic - a, toxic * (1 - share)) + log(clean - b, clean * (1 - share)))
    marked = counts.where((a >= 3) & (a * clean > b * toxic * 4)).select("part", a.alias("a"), b.alias("b"), ratio.alias("ratio"))
    best = marked.where(F.col("ratio") >= evidence).orderBy(F.desc("ratio"), F.desc(F.length("part")), "part").limit(100 * most).collect()
    terms, taken = [], []
    for row in best:
        if not any(part.startswith(row.part.rstrip()) or row.part.startswith(part.rstrip()) for part in taken):
            taken.append(row.part)
            weight = ((row.a + 0.5) / (toxic + 1)) / ((row.b + 0.5) / (clean + 1))
            terms.append(Term(row.part.rstrip(), not row.part.endswith(" "), math.log(weight)))
    return terms[:most]


def find_terms(docs: DataFrame, terms: list[Term], key: str, text: str = "text") -> DataFrame:
    """``id``, ``words``, the number of words of each text, and ``hits``, where a term stands in it.

    A hit gives the place in code points, the term it stands for and its weight, the number of
    wrong letters, and whether it is quoted or reported.
    """
    lexicon = docs.sparkSession.sparkContext.broadcast(terms)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lexicon(lexicon.value)
        for batch in batches:
            counts, hits = zip(*(known.hits(text or "") for text in batch["text"].to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64()), pa.array(hits, _HITS_TYPE)], ["id", "words", "hits"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(found, f"id {rows.schema['id'].dataType.simpleString()}, words long, hits {_HITS}")


def _features() -> dict[str, Column]:
    """Weight of the hits, alone and per thousand words, by how the terms are used.

    A misspelled term is abusive too; its own weight only corrects that where labels say so.
    """
    kinds = {"abusive": lambda h: ~h["quoted"], "misspelled": lambda h: ~h["quoted"] & (h["edits"] > 0), "quoted": lambda h: h["quoted"]}
    weight = {kind: F.aggregate(F.filter("hits", test), F.lit(0.0), lambda total, h: total + h["weight"]) for kind, test in kinds.items()}
    return {"dense": F.log1p(1000 * weight["abusive"] / F.greatest("words", F.lit(50))), **{kind: F.log1p(total) for kind, total in weight.items()}}


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, and the weights of a logistic regression on what is found of them."""

    terms: list[Term]
    weights: dict[str, float]
    base: float

    def score(self) -> Column:
        logit = sum((F.lit(self.weights[name]) * feature for name, feature in _features().items()), F.lit(self.base))
        return 1 / (1 + F.exp(-logit))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str, text: str = "text", sample: int = 3_000) -> ToxicityModel:
    """Fit on at most ``sample`` documents of each kind that ``labels`` (``key``, ``toxic`` 0 or 1) marks.

    The rows taken are those with the least hash of their key, so they are the same in every run.
    Without documents of both kinds nothing is learned, and every score is 0.
    """
    # Loaded here, as it takes much memory that the other corpus jobs can do without.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    marked = labels.where(F.col(key).isNotNull())
    chosen = [marked.where(F.col("toxic") == kind).select(key, "toxic").orderBy(F.xxhash64(key), key).limit(sample) for kind in (0, 1)]
    taken = F.broadcast(chosen[0].unionByName(chosen[1]).withColumnRenamed(key, "id"))
    rows = cut_lineage(docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(taken, "id"))
    terms = learn_terms(rows)
    if not terms:
        return ToxicityModel([], dict.fromkeys(_features(), 0.0), -1e3)
    found = find_terms(rows.select(F.struct("id", "toxic").alias("id"), "text"), terms, "id")
    names = list(_features())
    table = VectorAssembler(inputCols=names, outputCol="found").transform(found.select(F.col("id.toxic").alias("toxic"), *[f.alias(name) for name, f in _features().items()]))
    fitted = LogisticRegression(featuresCol="found", labelCol="toxic", regParam=1e-3).fit(table)
    return ToxicityModel(terms, dict(zip(names, fitted.coefficients.tolist())), fitted.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str, text: str = "text") -> DataFrame:
    """``id``, ``score`` from 0 to 1, higher for toxic texts, and the ``hits`` behind it.

    Only the text counts; a null text scores as an empty one. ``id`` is taken as it is, also if null
    or repeated.
    """
    return find_terms(docs, model.terms, key, text).select("id", model.score().alias("score"), "hits")
