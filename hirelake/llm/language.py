"""Language identification with language bitmasks over character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000
_WORD_CHARACTER = re.compile(r"[^\W\d_]")  # letters, and numerals such as ½ or Ⅷ
_HASHES = (0x9E3779B1, 0x85EBCA77)  # odd multipliers, one per probe of the filter
_CHUNK = 1 << 20

# Bytes of ASCII letters in lower case; other ASCII is a word's end; bytes of other scripts stay.
_FOLDED = np.arange(256, dtype="u4")
_FOLDED[65:91] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text))


def _grams(text: bytes) -> np.ndarray:
    """All 4-byte n-grams of a text as integers."""
    b = _FOLDED[np.frombuffer(b" " + text + b" ", "u1")]
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24 if len(b) > 3 else np.empty(0, "u4")


@dataclass
class LanguageFilter:
    """Bit-sliced Bloom filters: each cell is a mask of languages, so one probe asks all of them.

    A mask holds 64 languages; more of them take a further row of cells each.
    """

    languages: list[str]
    cells: np.ndarray  # a row per 64 languages
    false_positives: np.ndarray

    def _masks(self, grams: np.ndarray) -> np.ndarray:
        shift = np.uint32(33 - self.cells.shape[1].bit_length())
        masks = self.cells[:, (grams * np.uint32(_HASHES[0])) >> shift]
        return masks & self.cells[:, (grams * np.uint32(_HASHES[1])) >> shift]

    def shares(self, text: str) -> np.ndarray:
        """Share of the text's n-grams that each language knows, less what chance adds."""
        data, known, total = text.encode("utf-8", "replace"), np.zeros(len(self.languages)), 0
        for a in range(0, len(data), _CHUNK):
            masks = self._masks(_grams(data[a : a + _CHUNK]))
            total += masks.shape[1]
            for i in range(len(self.languages)):
                known[i] += np.count_nonzero(masks[i // 64] & masks.dtype.type(1 << i % 64))
        return np.clip((known / max(total, 1) - self.false_positives) / (1 - self.false_positives), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share (the first in order on a tie) and how far it leads, 0 to 1."""
        if not text or not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        shares = self.shares(text)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best] / shares.sum()) if shares.sum() else 0.0


def fit_filter(examples: list[tuple[str, str]], min_share: float = 0.02, log_cells: int = 20) -> LanguageFilter:
    """Fit on (text, language) rows.

    A language knows an n-gram if at least `min_share` of its texts have it and
    no language has it three times as often; so texts of mixed languages and
    wrong labels teach nothing.
    """
    languages = sorted({lang for _, lang in examples})
    rates = []
    for language in languages:
        texts = [np.unique(_grams(t.encode("utf-8", "replace"))) for t, lang in examples if lang == language]
        grams, counts = np.unique(np.concatenate(texts), return_counts=True)
        rates.append((grams, counts / len(texts)))
    grams = np.unique(np.concatenate([g for g, _ in rates])) if rates else np.empty(0, "u4")
    table = np.zeros((len(languages), len(grams)))
    for i, (own, rate) in enumerate(rates):
        table[i, np.searchsorted(grams, own)] = rate
    known = (table >= min_share) & (table * 3 >= table.max(axis=0, initial=0))
    kind = next(k for k, bits in (("u1", 8), ("u2", 16), ("u4", 32), ("u8", 64)) if min(len(languages), 64) <= bits)
    cells = np.zeros((max(-(-len(languages) // 64), 1), 1 << log_cells), kind)
    filled = np.zeros(len(languages))
    for i in range(len(languages)):
        row, bit = cells[i // 64], cells.dtype.type(1 << i % 64)
        for h in _HASHES:
            row[(grams[known[i]] * np.uint32(h)) >> np.uint32(32 - log_cells)] |= bit
        filled[i] = np.count_nonzero(row & bit)
    return LanguageFilter(languages, cells, (filled / (1 << log_cells)) ** len(_HASHES))


def sample_examples(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> list[tuple[str, str]]:
    """Up to about `max_examples` different labelled texts of each language, drawn by a hash of the text."""
    labelled = docs.where("text is not null and lang is not null").select("text", F.col("lang").alias("_lang"))
    labelled = labelled.withColumn("_key", F.xxhash64("text"))
    counts = {r["_lang"]: r["n"] for r in labelled.groupBy("_lang").agg(F.count_distinct("_key").alias("n")).collect()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, max_examples / n)]) if counts else None
    if share is None:
        return []
    drawn = F.pmod("_key", F.lit(1_000_003)) / 1_000_003.0 < share[F.col("_lang")]
    examples = labelled.where(drawn).groupBy("_lang", "_key").agg(F.min("text").alias("text"))
    return [(r["text"], r["_lang"]) for r in examples.toLocalIterator()]


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add lang_pred and score to `docs` (text and any other columns), one row per input row.

    Texts that are null or have no letter are `und` with score 0, as are all
    texts if the model knows no language; an empty table gives no rows.
    Columns of these two names in the input are replaced.
    """
    kept = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch["text"]]
            added = {"lang_pred": pa.array([f[0] for f in found], pa.string()), "score": pa.array([f[1] for f in found], pa.float64())}
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in batch.schema.names} | added)

    return kept.mapInArrow(run, kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema)
