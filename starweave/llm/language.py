"""Language identification in two steps: the family first, then the language within it.

Texts become vectors of hashed byte trigrams.  Linear support vector machines
decide between every two families, and then between every two languages of
the winning family, so closely related languages are told apart by models that
saw nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.shingles import pieces

UNKNOWN = "und"
# Families of languages by ISO 639-1 code; a language that is not listed forms a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu se",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
    "celtic": "br cy ga gd",
    "baltic": "lt lv",
}
FEATURES = 4096
_ROW_BYTES = 4 * FEATURES

# Letters in lower case; ASCII digits, punctuation and control characters count as spaces.
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(128)]


def family_of(language: str) -> str:
    code = language.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), language)


def trigram_features(texts: pa.Array) -> np.ndarray:
    """One row of unit length per text: the square roots of its hashed trigram counts."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts.cast(pa.large_binary())):
        b = _FOLD[np.frombuffer(text.as_buffer(), np.uint8)] if text.is_valid else _FOLD[:0]
        if len(b) > 2:
            codes = (b[:-2] * np.uint32(961) + b[1:-1] * np.uint32(31) + b[2:]) * np.uint32(2654435761) >> np.uint32(20)
            counts = np.bincount(codes[(b[:-2] != 32) | (b[1:-1] != 32)], minlength=FEATURES)
            out[row] = np.sqrt(counts)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, y: np.ndarray, steps: int = 300, decay: float = 1e-3) -> np.ndarray:
    """Weights of a linear support vector machine without offset, by averaged subgradient steps; ``y`` is 1 or -1."""
    weights = np.zeros(x.shape[1], np.float32)
    total = np.zeros_like(weights)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    for step in range(1, steps + 1):
        inside = (x @ weights) * y < 1
        weights += (x.T @ (share * y * inside) - decay * weights) / (decay * (step + 10))
        total += weights
    return total / steps


class _Choice:
    """One-versus-one machines between all pairs of names."""

    def __init__(self, names: list[str], x: np.ndarray, of: np.ndarray):
        self.names, self.pairs = names, list(combinations(range(len(names)), 2))
        self.weights = np.zeros((len(self.pairs), x.shape[1]), np.float32)
        for k, (i, j) in enumerate(self.pairs):
            rows = (of == names[i]) | (of == names[j])
            self.weights[k] = fit_svm(x[rows], np.where(of[rows] == names[i], 1, -1).astype(np.float32))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the name with most votes, and how surely it beats its closest rival (0 to 1)."""
        margins = x @ self.weights.T
        votes = np.zeros((len(x), len(self.names)))
        least = np.full((len(x), len(self.names)), np.inf)
        for k, (i, j) in enumerate(self.pairs):
            for name, margin in ((i, margins[:, k]), (j, -margins[:, k])):
                votes[:, name] += 1 / (1 + np.exp(-8 * np.clip(margin, -9, 9)))
                least[:, name] = np.minimum(least[:, name], margin)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.clip(least[np.arange(len(x)), best], -9, 9)))


class LanguageModel:
    """The machines between families, and those between the languages of each family."""

    def __init__(self, x: np.ndarray, languages: np.ndarray):
        families = np.array([family_of(v) for v in languages], object)
        self.families = _Choice(sorted(set(families)), x, families)
        self.within = []
        for name in self.families.names:
            rows = families == name
            self.within.append(_Choice(sorted(set(languages[rows])), x[rows], languages[rows]))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text; without any learned language all are unknown."""
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if not self.within or not len(texts):
            return names, scores
        x = trigram_features(texts)
        family, sure = self.families.predict(x)
        for k, choice in enumerate(self.within):
            rows = np.flatnonzero(family == k)
            if len(rows):
                best, score = choice.predict(x[rows])
                names[rows] = np.array(choice.names, object)[best]
                scores[rows] = np.minimum(sure[rows], score)
        return names, scores


def train_language_model(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", sample: int = 500
) -> LanguageModel:
    """Fit on about ``sample`` labelled documents of each language, drawn by a hash of their ids.

    Rows with a NULL text or language are not used.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    rows = rows.where("text is not null and language is not null")
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    limit = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, int(min(1, sample / n) * (1 << 30)))]) if counts else None
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < limit[F.col("language")]) if counts else rows.limit(0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1, _ROW_BYTES):
            vectors = [v.tobytes() for v in trigram_features(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(vectors, pa.binary())], names=["id", "language", "x"])

    id_type = rows.schema["id"].dataType.simpleString()
    table = drawn.mapInArrow(features, f"id {id_type}, language string, x binary").toPandas().sort_values(["id", "x"])
    x = np.frombuffer(b"".join(table["x"]), np.float32).reshape(-1, FEATURES)
    return LanguageModel(x, table["language"].to_numpy(object))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, then ``lang_pred`` and ``score`` (0 to 1).

    NULL texts and texts without a letter get ``und`` and score 0.  Columns of
    those two names in ``docs`` are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, at, _ROW_BYTES):
            names, scores = model.predict(batch.column(at))
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "lang_pred", "score"])

    fields = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    readable = has_letter(F.col(text_col))
    found = docs.mapInArrow(predict, fields)
    return found.withColumns(
        {
            "lang_pred": F.when(readable, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(readable, F.col("score")).otherwise(0.0),
        }
    )


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for NULL."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
