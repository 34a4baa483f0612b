"""Decision lists, learned by sequential covering with reduced-error pruning (Cohen, ICML 1995).

Each rule is grown on two thirds of the examples, adding one threshold at a time by FOIL gain, then pruned to the
prefix that scores best on the remaining third. Covered examples are removed before the next rule is learned.
Every step is a single Spark aggregation; only histograms and counts are collected to the driver.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hazeline.session import materialize_as_parquet

# Number of logarithmic histogram bins per power of two. Candidate thresholds lie between bins.
BINS_PER_DOUBLING = 16


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: Column) -> Column:
        value = F.nanvl(features[self.feature], F.lit(None))
        return F.coalesce(
            value > self.threshold if self.is_above else value <= self.threshold,
            F.lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order, each a conjunction of conditions that classifies a row as positive."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a CASE expression over a feature struct that returns the first matching rule as text, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_rule(rule, features), " AND ".join(map(str, rule))
            )
        return case_expr


class _Split(NamedTuple):
    """A candidate split, ordered by gain and then by margin (the relative width of the gap around the threshold)."""

    gain: float
    margin: float
    condition: Condition
    negatives: int


def learn_decision_list(
    examples: DataFrame,
    max_rules: int = 12,
    max_conditions: int = 4,
    min_support: int = 2,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn a decision list from the numeric struct column ``features`` and the boolean label ``positive``.

    Training stops at the first rule that covers fewer than ``min_support`` positives or is below ``min_precision``.
    Unlabelled rows are ignored, and a null or NaN feature never satisfies a condition. The list is empty unless
    there are both positive and negative examples.
    """
    labelled = materialize_as_parquet(examples.select("features", "positive").dropna())
    uncovered = labelled.withColumn(
        "prunes", F.pmod(F.xxhash64("features"), F.lit(3)) == 0
    )
    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            uncovered.filter(~F.col("prunes")), max_conditions, min_support
        )
        rule = (
            _prune_rule(unpruned_rule, uncovered, min_precision)
            if unpruned_rule
            else ()
        )
        if not rule:
            break
        rules.append(rule)
        uncovered = uncovered.filter(~_matches_rule(rule, F.col("features")))
    return DecisionList(tuple(rules))


def _matches_rule(rule: Rule, features: Column) -> Column:
    return reduce(
        operator.and_, (condition.holds(features) for condition in rule), F.lit(True)
    )


def _grow_rule(examples: DataFrame, max_conditions: int, min_support: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions:
        histograms = groupby(
            _compute_histograms(
                examples.filter(_matches_rule(rule, F.col("features")))
            ),
            lambda row: row.feature,
        )
        best = max(
            (
                split
                for _, bins in histograms
                for split in _iter_candidate_splits(list(bins), min_support)
            ),
            default=None,
        )
        if best is None or best.gain <= 0:
            break
        rule += (best.condition,)
        if not best.negatives:
            break
    return rule


def _compute_histograms(examples: DataFrame) -> list[Row]:
    """Return the class counts and value range of each bin, sorted by feature and then by value."""
    feature_names = examples.schema["features"].dataType.names
    values = F.array(
        *(F.col("features")[name].cast("double") for name in feature_names)
    )
    bins = (
        examples.select(
            "positive",
            F.explode(F.map_from_arrays(F.lit(feature_names), values)).alias(
                "feature", "value"
            ),
        )
        .filter(F.abs("value") < math.inf)
        .groupBy(
            "feature",
            F.signum("value"),
            F.floor(F.log2(F.abs("value")) * BINS_PER_DOUBLING),
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count_if("positive").alias("positives"),
            F.count("*").alias("rows"),
        )
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.low))


def _iter_candidate_splits(bins: Sequence[Row], min_support: int) -> Iterator[_Split]:
    total_positives = sum(row.positives for row in bins)
    total_rows = sum(row.rows for row in bins)
    positives_below = rows_below = 0
    for lower, upper in pairwise(bins):
        positives_below += lower.positives
        rows_below += lower.rows
        margin = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
        sides = {
            False: (positives_below, rows_below),
            True: (total_positives - positives_below, total_rows - rows_below),
        }
        for is_above, (positives, rows) in sides.items():
            if positives >= max(min_support, 1):
                gain = positives * math.log2(
                    positives * total_rows / (rows * total_positives)
                )
                condition = Condition(
                    lower.feature, is_above, (lower.high + upper.low) / 2
                )
                yield _Split(gain, margin, condition, rows - positives)


def _prune_rule(unpruned_rule: Rule, examples: DataFrame, min_precision: float) -> Rule:
    """Return the shortest prefix with the best pruning-set accuracy, or an empty rule if none is precise enough."""
    prefixes = [unpruned_rule[:length] for length in range(1, len(unpruned_rule) + 1)]
    score = F.when(~F.col("prunes"), 0).when(F.col("positive"), 1).otherwise(-1)

    def build_metrics(rule: Rule) -> Column:
        is_covered = _matches_rule(rule, F.col("features"))
        precision = F.avg(F.when(is_covered, F.col("positive").cast("int")))
        return F.struct(
            precision.alias("precision"),
            F.sum(F.when(is_covered, score)).alias("worth"),
        )

    metrics = dict(zip(prefixes, examples.agg(*map(build_metrics, prefixes)).first()))
    candidates = [
        rule
        for rule in prefixes
        if metrics[rule].precision >= min_precision and metrics[rule].worth >= 0
    ]
    return max(candidates, key=lambda rule: metrics[rule].worth, default=())
