"""Toxicity scores from gradient-boosted trees over a few dense features.

A lexicon of words and word beginnings typical of toxic texts is learned from labelled
ones.  A text's features are how densely its words come from it, how near they stand to
a second-person pronoun, and its rates of capitals, punctuation and disguised words.
Boosted trees turn these into a score, and isotonic regression, fitted on labelled texts
the trees have not seen, turns the score into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import free_name, read_text_table
from marquee.llm.words import utf8, words_of

TRAINING_TEXTS = 20_000  # labelled texts to learn from, chosen by a hash of the id
LEXICON_TERMS = 2_000
TOXIC_FROM = 0.5

_BEGINNINGS = (4, 5, 6)  # bytes; inflected and invented forms share their beginning
_LEAST_TEXTS = 4  # toxic texts that must hold a term
_NEAR = 5  # words
_COUNTED = 1_000  # texts whose terms a task counts together
_YOU = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre "
    "usted ustedes tú ti tus vosotros".encode().split()
)
_DISGUISED = re.compile(rb"[A-Za-z]+[*@$0134|!]+[A-Za-z]+")
FEATURES = (
    "lexicon_density", "lexicon_weight", "strongest_term", "near_second_person", "capitals", "shouted_words",
    "punctuation", "exclamation", "disguised_words", "length",
)


def terms_of(word: bytes) -> list[bytes]:
    """A word and, marked by a star, its beginnings."""
    return [word, *(word[:n] + b"*" for n in _BEGINNINGS if len(word) >= n)]


def features_of(text: bytes | None, lexicon: dict[bytes, float]) -> list[float]:
    """The features in the order of ``FEATURES``; all 0 for a text without words."""
    words = words_of(text)
    if not words:
        return [0.0] * len(FEATURES)
    known = {w: max(weights) for w in set(words) if (weights := [lexicon[t] for t in terms_of(w) if t in lexicon])}
    found = [i for i, w in enumerate(words) if w in known] if known else []
    near = sum(not _YOU.isdisjoint(words[max(0, i - _NEAR) : i + _NEAR + 1]) for i in found)
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(text) - len(text.translate(None, b"!?.,;:*#$%&@"))
    shouted = sum(len(w) > 2 and w.isupper() for w in text.split()) if capitals > len(words) else 0
    return [
        len(found) / len(words),
        sum(known[words[i]] for i in found) / len(words),
        max(known.values(), default=0.0),
        near / max(1, len(found)),
        capitals / len(text),
        shouted / len(words),
        marks / len(text),
        text.count(b"!") / len(text),
        len(_DISGUISED.findall(text)) / len(words),
        float(np.log1p(len(words))),
    ]


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_TERMS) -> dict[bytes, float]:
    """Terms typical of the toxic rows of ``(text, toxic)`` with their log odds: the
    ``size`` terms that tell the two kinds of text apart best."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, _COUNTED) for b in batches for at in range(0, b.num_rows, _COUNTED)):
            counts = Counter(), Counter()
            for text, toxic in zip(utf8(batch["text"]), batch["toxic"].to_pylist()):
                counts[toxic].update({t for w in set(words_of(text)) for t in terms_of(w)})
            terms = list(counts[0] | counts[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms, pa.binary()), *(pa.array([counts[i][t] for t in terms], pa.int64()) for i in (1, 0))],
                ["term", "toxic", "clean"],
            )

    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = F.col("toxic"), F.col("clean")
    odds = F.log((toxic + 0.5) / (totals[1] + 1)) - F.log((clean + 0.5) / (totals[0] + 1))
    terms = (
        labelled.select("text", "toxic").mapInArrow(count, "term binary, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(toxic >= _LEAST_TEXTS)
        .select("term", odds.alias("odds"), (toxic * odds).alias("evidence"))
        .where("odds > 2 and evidence > 15")
    )
    return {bytes(r["term"]): r["odds"] for r in terms.orderBy(F.desc("evidence"), "term").limit(size).collect()}


@dataclass
class ToxicityModel:
    """A lexicon, the trees over its features and their calibration; without trees,
    every text scores ``base``."""

    lexicon: dict[bytes, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float = 0.0

    def score(self, docs: DataFrame, text: str = "text", into: str = "toxicity") -> DataFrame:
        """Add the chance that each text is toxic; a column named ``into`` is replaced."""
        if self.trees is None:
            return docs.withColumn(into, F.lit(self.base))
        features, raw = free_name(docs, "features"), free_name(docs, "raw_score")
        out = docs.withColumn(features, array_to_vector(_features(docs.sparkSession, self.lexicon)(F.col(text))))
        own = [c for c in out.columns if c.lower() != into.lower()]
        scored = self.trees.setFeaturesCol(features).setPredictionCol(free_name(out, "class_"))
        scored = scored.setRawPredictionCol(free_name(out, "margins")).setProbabilityCol(free_name(out, "chances"))
        rated = scored.transform(out.select(*own)).withColumn(raw, vector_to_array(scored.getProbabilityCol())[1])
        if self.calibration is None:
            rated = rated.withColumn(into, F.col(raw))
        else:
            rated = self.calibration.setFeaturesCol(raw).setPredictionCol(into).transform(rated)
        return rated.select(*[c for c in docs.columns if c.lower() != into.lower()], into)


def _features(spark: SparkSession, lexicon: dict[bytes, float]) -> Callable[[Column], Column]:
    shared = spark.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([features_of(t, shared.value) for t in utf8(texts)], pa.list_(pa.float64()))

    return features.asNondeterministic()


def fit_toxicity(labelled: DataFrame, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from the rows ``(text, toxic)``.  One row in four calibrates the scores.
    Rows whose label is neither 0 nor 1 are left out; if one kind is missing, every text
    scores the share of toxic rows (0 without rows)."""
    rows = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = rows.withColumn("calibrates", F.xxhash64("text") % 4 == 0).checkpoint()
    counts = {(r[0], r[1]): r[2] for r in rows.groupBy("calibrates", "toxic").count().collect()}
    if not counts.get((False, 0)) or not counts.get((False, 1)):
        return ToxicityModel({}, None, None, sum(n for (_, t), n in counts.items() if t) / max(1, sum(counts.values())))
    lexicon = learn_lexicon(rows.where("not calibrates"))
    vector = array_to_vector(_features(rows.sparkSession, lexicon)(F.col("text")))
    made = rows.select(vector.alias("features"), F.col("toxic").cast("double").alias("label"), "calibrates").checkpoint()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(made.where("not calibrates"))
    calibration = None
    if counts.get((True, 0)) and counts.get((True, 1)):
        rated = model.transform(made.where("calibrates")).select(vector_to_array("probability")[1].alias("raw"), "label")
        calibration = IsotonicRegression(featuresCol="raw").fit(rated)
    return ToxicityModel(lexicon, model, calibration)


def held_out(doc_id: Column) -> Column:
    """One document in five, by the checksum of its id, is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_on_documents(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents that are not held out."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that score ``TOXIC_FROM`` or more; all others stay as they are."""
    score = free_name(docs, "toxicity")
    return fit_on_documents(docs, labels).score(docs, into=score).where(F.col(score) < TOXIC_FROM).select(*docs.columns)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = fit_on_documents(docs, read_text_table(spark, tables_dir, "labels")).score(docs)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
