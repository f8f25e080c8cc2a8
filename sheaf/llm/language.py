"""Language identification: the family first, then the language within it.

Texts are described by the shares of their hashed two- and three-letter
sequences.  A linear support vector machine per family finds the family; within
it, one machine for each pair of languages votes.  All of these are weighted sums
over sequences, so one pass over a text, however long, gives every decision.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.pieces import CODES, _character_tables, text_column, windows

FEATURES = 1 << 12
UNDETERMINED = "und"
# Closely related languages by family, as ISO 639-1 codes; any other code is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "turkic": ["az", "kk", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
}
LETTER = regex.compile(r"\p{L}")


def family_of(language: str) -> str:
    return next((name for name, codes in FAMILIES.items() if language in codes), language)


@dataclass
class LanguageModel:
    """A row of weights and an offset for each family, then for each pair of related languages."""

    languages: list[str]
    families: list[str] = field(default_factory=list)
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, FEATURES), np.float32))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    def predict(self, texts) -> tuple[list[str], np.ndarray]:
        """Language and a score from 0 to 1 for each text; ``und`` for texts without a letter."""
        texts = text_column(texts)
        names, scores = [], []
        for first, last in windows(texts):
            part = texts.slice(first, last - first).to_pylist()
            name, score = self._decide(self._sums(part))
            lettered = [bool(LETTER.search(t)) for t in part]
            names += [n if ok else UNDETERMINED for n, ok in zip(name, lettered)]
            scores.append(np.where(lettered, score, 0.0))
        return names, np.concatenate(scores) if scores else np.zeros(0)

    def _sums(self, texts: list[str]) -> np.ndarray:
        if not len(self.weights):
            return np.zeros((len(texts), 0))
        grams, starts, counts = sequences(texts)
        sums = np.stack([np.add.reduceat(row[grams], starts) for row in self.weights], axis=1)
        return sums / counts[:, None] + self.offsets

    def _decide(self, sums: np.ndarray) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(sums), np.zeros(len(sums))
        rows = np.arange(len(sums))
        family = np.argmax(sums[:, :len(self.families)], axis=1) if len(self.families) > 1 else np.zeros(len(sums), int)
        sure = _share(sums[rows, family]) if len(self.families) > 1 else np.ones(len(sums))
        votes = np.full((len(sums), len(self.languages)), -np.inf)
        families = self.families or [family_of(self.languages[0])]
        for k, language in enumerate(self.languages):
            votes[family == families.index(family_of(language)), k] = 0
        column = len(self.families) if len(self.families) > 1 else 0
        for k, (a, b) in enumerate(self.pairs):
            chance = _share(sums[:, column + k])
            votes[:, self.languages.index(a)] += chance
            votes[:, self.languages.index(b)] += 1 - chance
        best = np.argmax(votes, axis=1)
        rivals = np.maximum(np.isfinite(votes).sum(axis=1) - 1, 1)
        alone = np.isfinite(votes).sum(axis=1) == 1
        return [self.languages[k] for k in best], sure * np.where(alone, 1.0, votes[rows, best] / rivals)


def _share(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter sequences of lower-cased texts, the first of each text, and their number."""
    whole = "".join(f" {t}  " for t in texts)
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
    lower = _character_tables()[1]
    codes = np.where(codes < CODES, lower[codes % CODES], codes)
    two = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77)
    three = two + codes[2:] * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - FEATURES.bit_length() + 1)
    mixed = np.empty(2 * len(two), np.uint32)
    mixed[0::2], mixed[1::2] = two, three
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 3
    starts = np.cumsum(sizes) - sizes
    counts = 2 * sizes.astype(np.float64)
    counts[-1] -= 4
    return mixed >> shift, 2 * starts, counts


def _machine(x: np.ndarray, positive: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine with squared hinge loss, by accelerated gradient steps.

    Both sides weigh the same, however many rows they have.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    cost = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(8):
        probe = x.T @ (cost * (x @ probe))
        size = float(np.linalg.norm(probe)) or 1.0
        probe /= size
    rate = 1 / (2 * size + 2 + penalty)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_b = w, b
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead + ahead_b)) * cost * y
        new, new_b = ahead + rate * (2 * (x.T @ slack) - penalty * ahead), ahead_b + rate * 2 * float(slack.sum())
        pull = step / (step + 3)
        ahead, ahead_b = new + pull * (new - w), new_b + pull * (new_b - b)
        w, b = new, new_b
    return w, b


def fit_rows(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit every machine on labelled texts held in memory."""
    known = sorted(set(languages))
    model = LanguageModel(known)
    if len(known) < 2:
        return model
    x = np.zeros((len(texts), FEATURES), np.float32)
    for k, text in enumerate(texts):
        grams, _, counts = sequences([text])
        x[k] = np.bincount(grams, minlength=FEATURES) / counts[0]
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
    x *= scale
    label = np.array(languages)
    family = np.array([family_of(code) for code in languages])
    families = sorted(set(family.tolist()))
    fitted = [_machine(x, family == name) for name in families] if len(families) > 1 else []
    for name in families:
        for a, b in combinations([code for code in known if family_of(code) == name], 2):
            rows = (label == a) | (label == b)
            fitted.append(_machine(x[rows], label[rows] == a))
            model.pairs.append((a, b))
    model.families = families
    model.weights = np.stack([w * scale for w, _ in fitted]).astype(np.float32)
    model.offsets = np.array([b for _, b in fitted], np.float32)
    return model


def fit(labelled: DataFrame, rows_per_language: int = 1000, longest: int = 20_000,
        text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit on a random sample of about ``rows_per_language`` labelled texts of each language.

    The sample is what bounds the work.  Texts of more than ``longest``
    characters are cut, and each piece may be drawn like a text of its own;
    rows without a text or a label teach nothing.  With one language every
    lettered text is in it; with none, all are undetermined.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    pieces = F.greatest(F.ceil(F.length("text") / longest), F.lit(1)).cast("int")
    counts = {row["lang"]: row["pieces"] for row in rows.groupBy("lang").agg(F.sum(pieces).alias("pieces")).collect()}
    shares = {code: min(1.0, rows_per_language / n) for code, n in counts.items()}
    if not shares:
        return LanguageModel([])
    drawn = rows.withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1))).sampleBy("lang", shares, seed=7)
    sample = drawn.select("lang", F.col("text").substr(F.col("piece") * longest + 1, F.lit(longest)).alias("text")).collect()
    return fit_rows([row["text"] for row in sample], [row["lang"] for row in sample])


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` for a text column; null texts are ``und``."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(pa.array(texts, pa.large_string(), from_pandas=True))
        return pd.DataFrame({"lang": names, "score": scores})

    return predict(text)


def held_out(id_column: str = "doc_id", parts: int = 5) -> Column:
    """True for the rows kept out of training: the id's CRC-32 is divisible by ``parts``.

    A null id counts as held out, so it never trains.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == 0, F.lit(True))
