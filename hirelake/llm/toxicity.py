"""Toxicity by the nearest labelled examples under exact TF-IDF cosine."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.store import save

MAX_EXAMPLES = 20_000
MAX_TERMS = 20_000
NEIGHBOURS = 25
MIN_SURPRISE = 14.0  # one in a million by chance
BLOCK = 128
_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5, 6)


def _terms(word: str) -> list[str]:
    """A word counts as itself and as its first letters, which inflected forms share."""
    return [word, *(word[:n] + "*" for n in _PREFIXES if len(word) >= n)]


def choose_terms(examples: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """Terms that are much more frequent in toxic examples (text, toxic) than in others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                found = {t for w in set(_WORD.findall((text.as_py() or "").lower())) for t in _terms(w)}
                seen.update(found)
                if label:
                    toxic.update(found)
        rows = [(t, n, toxic[t]) for t, n in seen.items()]
        names = ["term", "n", "toxic"]
        kinds = [pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    size, toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not size or not toxic or toxic == size:
        return []
    base = toxic / size
    terms = examples.select("text", "toxic").mapInArrow(count, "term string, n long, toxic long")
    terms = terms.groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    rate = F.col("toxic") / F.col("n")
    # evidence against chance, in natural logarithms (the exponent of Chernoff's bound)
    other = F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - base))).otherwise(0.0)
    surprise = F.when(rate > base, F.col("n") * (rate * F.log(rate / base) + other)).otherwise(0.0)
    telling = terms.where((surprise >= MIN_SURPRISE) & (rate >= F.least(F.lit(0.5), F.lit(5 * base))))
    return [r["term"] for r in telling.orderBy(surprise.desc(), "term").limit(max_terms).collect()]


class _WordTerms(dict):
    """The chosen terms of each stretch between spaces, found once per distinct stretch."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self.ids = {t: i for i, t in enumerate(terms)}

    def __missing__(self, part: str) -> tuple[int, ...]:
        found = tuple(self.ids[t] for w in _WORD.findall(part.lower()) for t in _terms(w) if t in self.ids)
        if len(self) < 1_000_000:  # beyond, stretches are looked up each time
            self[part] = found
        return found


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per row of `docs` (doc_id, text): the chosen terms in it and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordTerms(terms)
        for batch in batches:
            found = []
            for text in batch["text"]:
                hits = [t for part in map(known.__getitem__, (text.as_py() or "").split()) if part for t in part]
                found.append(sorted(Counter(hits).items()))
            ids = pa.array([[t for t, _ in f] for f in found], pa.list_(pa.int32()))
            counts = pa.array([[n for _, n in f] for f in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, counts], ["doc_id", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, terms array<int>, counts array<int>"
    )


class ExampleIndex:
    """Inverted index of labelled examples with the largest weight per term and block of examples."""

    def __init__(self, rows: list[tuple[int, list[int], list[int], int]], idf: np.ndarray, neighbours: int = NEIGHBOURS):
        rows = sorted(rows, key=lambda r: (r[1], r[0]))  # like examples share a block, which makes its bounds tight
        self.idf, self.neighbours = idf, neighbours
        self.doc_ids = np.array([r[0] for r in rows], "i8")
        self.toxic = np.array([r[3] for r in rows], "f8")
        self.prior = (self.toxic.sum() + 0.1) / (len(rows) + 1)
        bare = np.array([not r[1] for r in rows], bool)
        self.without_terms = (self.toxic[bare].sum() + self.prior) / (bare.sum() + 1)
        postings: dict[int, list[tuple[int, float]]] = {}
        for i, (_, terms, counts, _) in enumerate(rows):
            for term, weight in zip(terms, self.vector(terms, counts), strict=True):
                postings.setdefault(term, []).append((i, weight))
        self.postings, self.blocks = {}, -(-len(rows) // BLOCK)
        for term, found in postings.items():
            at, weight = np.array([f[0] for f in found]), np.array([f[1] for f in found])
            edges = np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK)
            blocks = np.flatnonzero(np.diff(edges))
            self.postings[term] = at, weight, edges, blocks, np.maximum.reduceat(weight, edges[blocks])
        self.known: dict[tuple, tuple[float, list[int]]] = {}

    def vector(self, terms: list[int], counts: list[int]) -> np.ndarray:
        """TF-IDF weights scaled to length one."""
        weights = (1 + np.log(counts)) * self.idf[terms] if terms else np.empty(0)
        return weights / np.linalg.norm(weights) if len(weights) else weights

    def nearest(self, terms: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The examples of largest cosine (in index order on a tie) and their cosines, all above 0.

        Blocks are read in order of their upper bounds until no block left can
        hold a nearer example, so the result is that of a full search.
        """
        query = [(self.postings[t], w) for t, w in zip(terms, self.vector(terms, counts), strict=True) if t in self.postings]
        bounds = np.zeros(self.blocks)
        for (_, _, _, blocks, most), weight in query:
            bounds[blocks] += weight * most
        best, scores = np.empty(0, "i8"), np.empty(0)
        for block in np.lexsort((np.arange(self.blocks), -bounds)):
            if bounds[block] <= 0 or len(best) == self.neighbours and bounds[block] < scores[-1] - 1e-12:
                break
            cosine = np.zeros(BLOCK)
            for (at, weights, edges, _, _), weight in query:
                a, b = edges[block], edges[block + 1]
                cosine[at[a:b] - block * BLOCK] += weight * weights[a:b]
            found = np.flatnonzero(cosine > 0)
            best, scores = np.append(best, found + block * BLOCK), np.append(scores, np.round(cosine[found], 12))
            order = np.lexsort((best, -scores))[: self.neighbours]
            best, scores = best[order], scores[order]
        return best, scores

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[int]]:
        """Toxic share of the nearest examples, weighted by cosine, and their doc_ids.

        One vote of the share among all examples steadies scores that rest on
        few or distant neighbours; a text without any telling term has the
        share of such examples.
        """
        if not terms:
            return float(self.without_terms), []
        key = (*terms, *counts)
        if key not in self.known:
            best, cosine = self.nearest(terms, counts)
            value = (cosine @ self.toxic[best] + self.prior) / (cosine.sum() + 1)
            self.known[key] = float(value), self.doc_ids[best[:5]].tolist()
        return self.known[key]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Score each row of `docs` (doc_id, text) by its nearest examples.

    `labels` (doc_id, toxic) names the examples; about `max_examples` of them
    at most, drawn by a hash of doc_id, fit the model.  Document frequencies
    come from all documents.  Returns doc_id, score (0 to 1) and evidence (the
    doc_ids of up to five nearest examples).  Null and empty texts are texts
    without telling terms; without labels every score is the prior; an id
    labelled more than once counts as toxic if any label says so.
    """
    labelled = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_examples / max(1, labelled.count())
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003.0 < share)
    examples = save(docs.select("doc_id", "text").join(drawn, "doc_id"), "examples")
    terms = choose_terms(examples)
    counted = save(term_counts(docs, terms), "terms")
    rows = term_counts(examples, terms).join(drawn, "doc_id").collect()  # at most about max_examples
    frequencies = counted.select(F.explode("terms").alias("t")).groupBy("t").agg(F.count("*").alias("n")).collect()
    idf = np.full(len(terms), np.log(1 + counted.count()))
    for r in frequencies:
        idf[r["t"]] -= np.log(1 + r["n"])
    index = ExampleIndex([(r["doc_id"], r["terms"], r["counts"], r["toxic"]) for r in rows], np.maximum(idf, 1e-3), neighbours)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            found = [index.score(t, n) for t, n in zip(batch["terms"].to_pylist(), batch["counts"].to_pylist(), strict=True)]
            scores, evidence = pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores, evidence], ["doc_id", "score", "evidence"])

    return counted.mapInArrow(run, "doc_id long, score double, evidence array<long>")
