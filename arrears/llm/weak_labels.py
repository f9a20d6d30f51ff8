"""Quality classifier trained on heuristic labels instead of labelled documents.

Several heuristics vote on every document or abstain.  Expectation-maximisation
estimates how often each is right from how they agree, and so how likely each
document is poor.  These probabilities are the labels of a linear model over
hashed tokens, which then scores every document, also where heuristics abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import fraction, read_table, staged, unused, word_count

#: The linear model is fitted on about this many distinct texts, chosen by their hashes.
TRAINING_ROWS = 20_000

BUCKETS = 1 << 16

#: A document is rejected only if it is more likely poor than this.
REJECTED = 0.8

#: Common function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the and of to in is that it was for with der die und das ein zu den von im des "
    "la le les et un une est du que el los en las por es"
).split()

_SYMBOL = r"[^\p{L}\p{N}\s.,;:'\"()\-?!]"
_REPEATED = r"(?<!\S)(\S{1,64})(?=\s+\1(?!\S))"
_COMMON = r"(?i)(?<!\S)(?:" + "|".join(FUNCTION_WORDS) + r")(?!\S)"

#: For each heuristic: the measure of a text is fine within the first range, and poor outside the second.
RANGES = {
    "capitals": ((0, 0.5), (0, 2)),
    "symbols": ((0, 0.05), (0, 0.3)),
    "shouts": ((0, 0.05), (0, 0.3)),
    "repeats": ((0, 0.1), (0, 0.4)),
    "common": ((0.1, 1), (0.05, 1)),
    "letters": ((4, 7.5), (2.5, 8.5)),
}


#: The vote of a heuristic on a text in a script that it isn't made for.  It tells nothing about the text.
UNFIT = 2


def with_votes(docs: DataFrame, text_col: str, column: str) -> DataFrame:
    """Add the heuristics' votes on each text: 1 for poor, 0 for fine, -1 where one abstains, or ``UNFIT``.

    All measures but ``repeats`` are counts for each word.  Runs of one word
    are cut to a single one before function words and letters are counted.
    All heuristics abstain on a text without words, and the one for function
    words on fewer than 30 words.

    The function words are those of four languages, so that heuristic is unfit for
    other scripts than Latin.  Only ``repeats`` fits scripts like Chinese and Thai,
    which put no spaces between words, and others with three bytes a letter.
    """
    words, once, measures = (unused(docs, n) for n in ("_words", "_once", "_measures"))
    text = F.col(text_col)
    measured = docs.withColumns({words: word_count(text), once: F.regexp_replace(text, _REPEATED, "")})

    def for_each_word(count: Column) -> Column:
        return count / F.when(F.col(words) > 0, F.col(words))

    counts = {
        "capitals": for_each_word(F.regexp_count(text, F.lit(r"\p{Lu}"))),
        "symbols": for_each_word(F.regexp_count(text, F.lit(_SYMBOL))),
        "shouts": for_each_word(F.regexp_count(text, F.lit("!"))),
        "repeats": 1 - F.char_length(F.regexp_replace(once, r"\s+", " ")) / F.when(F.col(words) > 0, F.char_length(text)),
        "common": F.when(F.col(words) >= 30, for_each_word(F.regexp_count(F.col(once), F.lit(_COMMON)))),
        "letters": for_each_word(F.char_length(F.regexp_replace(once, r"\s+", " "))),
    }
    measured = measured.withColumn(measures, F.struct(*[c.alias(n) for n, c in counts.items()]))
    # UTF-8 has one byte for most Latin letters, two for Greek or Cyrillic ones, and three for those of most Asian scripts.
    letters = F.regexp_count(text, F.lit(r"[\p{L}\p{M}]")) * 2 > F.char_length(text)
    two_bytes, three_bytes = (F.coalesce((F.octet_length(text) > F.char_length(text) * n) & letters, F.lit(False)) for n in (1.5, 2.1))
    unfit = dict.fromkeys(RANGES, three_bytes) | {"repeats": F.lit(False), "common": two_bytes}
    votes = [
        F.when(unfit[n], UNFIT)
        .when(F.col(measures)[n].between(*fine), 0)
        .when(~F.col(measures)[n].between(*bearable), 1)
        .otherwise(-1)
        for n, (fine, bearable) in RANGES.items()
    ]
    return measured.withColumn(column, F.array(*votes)).drop(words, once, measures)


@dataclass(frozen=True)
class LabelModel:
    """``share`` of poor documents, and each heuristic's chance of every vote on fine and poor ones."""

    share: float
    chances: np.ndarray  # heuristics x votes (-1, 0, 1) x (fine, poor)

    def poor(self, patterns: np.ndarray) -> np.ndarray:
        """The probability that documents with these votes are poor."""
        picked = self.chances[np.arange(patterns.shape[1]), np.minimum(patterns, 1) + 1]
        picked = np.where((patterns == UNFIT)[..., None], 1.0, picked)
        logs = np.log(picked).sum(1) + np.log([1 - self.share, self.share])
        return 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -500, 500)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns and how many documents have each.

    It starts from the heuristics' majority.  Half a vote is added to every
    count, so that no chance is ever 0 or 1.
    """
    cast = np.maximum(((patterns == 0) | (patterns == 1)).sum(1), 1)
    poor = 0.05 + 0.9 * (patterns == 1).sum(1) / cast
    for _ in range(rounds):
        weights = np.column_stack([counts * (1 - poor), counts * poor])
        tallies = np.array([[weights[patterns[:, i] == v].sum(0) for v in (-1, 0, 1)] for i in range(patterns.shape[1])])
        share = (weights[:, 1].sum() + 0.5) / (counts.sum() + 1)
        model = LabelModel(share, (tallies + 0.5) / (tallies + 0.5).sum(1, keepdims=True))
        before, poor = poor, model.poor(patterns)
        if np.abs(before - poor).max() < 1e-6:
            break
    return model


def features(docs: DataFrame, text_col: str, column: str) -> DataFrame:
    """Add hashed token counts, scaled to length 1.

    Marks stand for repeated words and for words in capitals, and runs of
    punctuation are tokens of their own.
    """
    tokens, counts = unused(docs, "_tokens"), unused(docs, "_counts")
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), _REPEATED, "\u0001repeated")
    text = F.regexp_replace(text, r"\b\p{Lu}{2,}\b", "\u0001capitals")
    text = F.regexp_replace(text, r"([^\p{L}\p{N}\s\x01]+)", " $1 ")
    split = docs.withColumn(tokens, F.split(text, r"\s+"))
    counted = HashingTF(numFeatures=BUCKETS, inputCol=tokens, outputCol=counts).transform(split).drop(tokens)
    return Normalizer(inputCol=counts, outputCol=column).transform(counted).drop(counts)


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    scorer: LogisticRegressionModel

    def score(self, docs: DataFrame, text_col: str = "text", column: str = "poor") -> DataFrame:
        """Add the probability that each document is poor, replacing a column of that name."""
        hashed, raw, chance = (unused(docs, n) for n in ("_features", "_raw", "_chance"))
        scorer = self.scorer.copy().setFeaturesCol(hashed).setRawPredictionCol(raw).setProbabilityCol(chance)
        scored = scorer.setPredictionCol("").transform(features(docs, text_col, hashed))
        return scored.withColumn(column, vector_to_array(chance)[1]).drop(hashed, raw, chance)


def fit(docs: DataFrame, text_col: str = "text", training_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Fit both models; None for a table without rows.

    The label model counts the votes on all documents.  There are at most
    4 to the power of 6 vote patterns, however many documents.  The scorer is
    fitted on about ``training_rows`` distinct texts, each of which counts once
    however many copies it has.
    """
    text = docs.select(F.col(text_col).alias("text"))
    voted = with_votes(text, "text", "votes").groupBy("votes")
    counted = voted.agg(F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts")).collect()
    if not counted:
        return None
    patterns = np.array([r["votes"] for r in counted])
    counts = np.array([r["rows"] for r in counted], float)
    labels = fit_label_model(patterns, counts)
    poor = {"".join(map(str, p)): float(x) for p, x in zip(patterns.tolist(), labels.poor(patterns), strict=True)}
    known = F.create_map(*[F.lit(x) for pair in poor.items() for x in pair])
    texts = max(1, sum(r["texts"] for r in counted))  # copies have equal votes, so none is counted twice
    sample = text.filter(fraction(F.col("text"), F.lit("sample")) < training_rows / texts).distinct()
    voted = with_votes(sample, "text", "votes")
    labelled = features(voted, "text", "features").select("features", known[F.concat_ws("", "votes")].alias("chance"))
    labelled = staged(labelled, "training")
    both = F.array(F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")),
                   F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight")))
    trainer = LogisticRegression(weightCol="weight", regParam=0.1, maxIter=40)
    return QualityModel(labels, trainer.fit(labelled.select("features", F.inline(both))))


def classify(docs: DataFrame, text_col: str = "text", model: QualityModel | None = None) -> DataFrame:
    """Add ``poor``, a document's probability to be poor, and ``keep``, unless that is above ``REJECTED``.

    Null and empty texts count as fine: nothing speaks against them.  All other
    columns are kept; those named ``poor`` or ``keep`` are replaced.
    """
    model = model or fit(docs, text_col)
    if model is None:
        return docs.withColumn("poor", F.lit(0.0)).withColumn("keep", F.lit(True))
    empty = F.coalesce(word_count(F.col(text_col)), F.lit(0)) == 0
    scored = model.score(docs, text_col)
    scored = scored.withColumn("poor", F.when(empty, 0.0).otherwise(F.col("poor")))
    return scored.withColumn("keep", F.col("poor") <= REJECTED)


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability to be poor, and whether a corpus should keep it."""
    return classify(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "poor", "keep")
