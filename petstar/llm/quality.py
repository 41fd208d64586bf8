"""Text quality by a sparse ensemble of rules over text statistics.

A random forest on labelled texts proposes rules: each path from a root to a
node is a conjunction of bounds on statistics. Logistic regression with a lasso
penalty weighs the rules and drops most of them. The result is a Spark column
expression, so scoring runs inside the scan of the texts, without Python.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petstar.llm.scratch import stored

THRESHOLD = 0.3
TREES = 20
DEPTH = 4
PENALTY = 0.001
#: Labelled texts that training uses at most, about; a larger set is sampled.
EXAMPLES = 20_000


def text_statistics(text: Column) -> Column:
    """A struct of statistics of the whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    words, lines = F.split(text, r"[\x20\x09-\x0D]+"), F.split(text, r"\n+")
    share = lambda part, whole: part / F.greatest(whole, F.lit(1.0))
    distinct = F.size(F.array_distinct(words)).cast("double")
    n_words, n_chars = F.size(words).cast("double"), F.char_length(text).cast("double")
    return F.struct(
        F.log1p(n_words).alias("log_words"),
        share(n_chars, n_words).alias("chars_per_word"),
        share(distinct, n_words).alias("distinct_words"),
        # The share of new words falls with a text's length; this ratio hardly does.
        (F.log1p(distinct) / F.log1p(n_words)).alias("richness"),
        share(F.size(F.array_distinct(lines)).cast("double"), F.size(lines).cast("double")).alias("distinct_lines"),
        share(n_words, F.size(lines).cast("double")).alias("words_per_line"),
        share(count(r"\p{Lu}"), n_chars).alias("capitals"),
        share(count(r"[0-9]"), n_chars).alias("digits"),
        share(count(r"[^\p{L}\p{N}\s]"), n_chars).alias("symbols"),
        share(count(r"[^\p{L}\p{N}\s]{2,}"), n_words).alias("symbol_runs"),
        share(count(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)"), n_words).alias("symbol_words"),
        share(count(r"[.!?](?!\S)"), n_words).alias("sentence_ends"),
    )


Rule = tuple[tuple[str, float, float], ...]


def tree_rules(root: object, names: list[str]) -> set[Rule]:
    """The paths from the root to every other node, as (statistic, above, up to) bounds."""
    rules: set[Rule] = set()
    open_nodes = [(root, {})]
    while open_nodes:
        node, bounds = open_nodes.pop()
        if bounds:
            rules.add(tuple(sorted((name, low, high) for name, (low, high) in bounds.items())))
        if node.subtreeDepth():
            name, cut = names[node.split().featureIndex()], node.split().threshold()
            low, high = bounds.get(name, (-math.inf, math.inf))
            open_nodes.append((node.leftChild(), bounds | {name: (low, min(high, cut))}))
            open_nodes.append((node.rightChild(), bounds | {name: (max(low, cut), high)}))
    return rules


def rule_column(rule: Rule, statistics: Column) -> Column:
    """Whether a text's statistics lie within all bounds of the rule."""
    tests = [statistics[name] > low for name, low, _ in rule if low > -math.inf]
    tests += [statistics[name] <= high for name, _, high in rule if high < math.inf]
    held = tests[0]
    for test in tests[1:]:
        held = held & test
    return held


class RuleEnsemble:
    """Weighted rules; ``score`` gives the probability of good quality as a column."""

    def __init__(self, intercept: float, weights: dict[Rule, float]) -> None:
        self.intercept = intercept
        self.weights = weights

    def score(self, statistics: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(rule_column(rule, statistics), F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def lasso_weights(held: np.ndarray, good: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression whose weights pay ``penalty`` each for their size.

    ``held`` tells which rule (column) holds for which text (row).
    """
    inputs = np.hstack([held, np.ones((len(held), 1))]).astype(np.float32)
    direction = np.ones(inputs.shape[1], dtype=np.float32)
    for _ in range(20):
        direction = inputs.T @ (inputs @ direction)
        size = np.linalg.norm(direction)
        direction /= size
    step = 4 * len(held) / (1.05 * size)
    shrink = np.append(np.full(held.shape[1], step * penalty), 0.0)
    weights = ahead = np.zeros(inputs.shape[1])
    pace = 1.0
    for _ in range(steps):
        slope = inputs.T @ (1 / (1 + np.exp(-(inputs @ ahead))) - good) / len(held)
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        next_pace = (1 + math.sqrt(1 + 4 * pace * pace)) / 2
        ahead, weights, pace = new + (pace - 1) / next_pace * (new - weights), new, next_pace
    return float(weights[-1]), weights[:-1]


def fit_rules(examples: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> RuleEnsemble:
    """Learn from the stored table ``examples`` (statistics, quality 0 or 1), of at most about ``EXAMPLES`` rows.

    Without examples of both kinds there is nothing to tell apart: the score is
    then their share of good texts, smoothed by one of each kind.
    """
    known = examples.select("statistics.*", "quality").toPandas()
    good = known.pop("quality").to_numpy(dtype=float)
    if len(set(good)) < 2:
        return RuleEnsemble(math.log((good.sum() + 1) / (len(good) - good.sum() + 1)), {})
    names = list(known.columns)
    vectors = examples.select(
        F.col("quality").cast("double").alias("label"),
        array_to_vector(F.array(*(F.col("statistics")[n] for n in names))).alias("features"),
    )
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode"), names) for tree in forest.trees)))
    values = {name: known[name].to_numpy() for name in names}
    held = np.stack(
        [np.all([(values[n] > low) & (values[n] <= high) for n, low, high in rule], axis=0) for rule in rules], axis=1
    )
    intercept, weights = lasso_weights(held, good, penalty)
    return RuleEnsemble(intercept, {rule: float(w) for rule, w in zip(rules, weights) if abs(w) > 1e-4})


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents, by a checksum of the id, that training never sees."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fitted(statistics: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Rules from the stored table ``statistics`` (doc_id, statistics) and the labels outside the held-out fifth."""
    known = labels.where("quality IN (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    # Chosen by id, so that the same labels always give the same rules.
    taken = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * EXAMPLES / max(1, known.count())
    examples = statistics.join(known.where(taken), "doc_id").select("statistics", "quality")
    return fit_rules(stored(examples.coalesce(4), "quality-examples"))


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 if score >= threshold).

    Only statistics of the whole text enter a score; null texts count as empty
    ones. Labels without a quality, and those of held-out documents, are unused.
    """
    statistics = stored(docs.select("doc_id", text_statistics(F.col("text")).alias("statistics")), "text-statistics")
    score = fitted(statistics, labels).score(F.col("statistics"))
    return statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    scores = quality_scores(docs, labels, threshold)
    ids = stored(scores.where("predicted = 0").select("doc_id").distinct(), "rejected-documents")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
