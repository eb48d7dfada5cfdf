"""An interpretable quality classifier made of a short list of weighted rules.

See Friedman and Popescu, "Predictive learning via rule ensembles", 2008. Every path in a forest of shallow trees
is a candidate rule over text statistics. A lasso logistic regression selects a few of them, which are compiled into
one column expression, so scoring needs no model object on the executors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.frames import prefix_input_columns, stored, restore_input_columns
from tallystar.llm.text_statistics import STATISTICS, text_statistics
from tallystar.sources.scratch import release

log = logging.getLogger(__name__)


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of ``(statistic, comparison, threshold)`` conditions, where the comparison is ``<=`` or ``>``."""

    conditions: tuple[tuple[str, str, float], ...] = ()

    def narrowed(self, statistic: str, comparison: str, threshold: float) -> Rule:
        """Return the rule with one more split. It replaces any bound of the same kind, as deeper splits are tighter."""
        others = [
            condition
            for condition in self.conditions
            if condition[:2] != (statistic, comparison)
        ]
        return Rule(tuple(sorted([*others, (statistic, comparison, threshold)])))

    @property
    def sql(self) -> str:
        """The rule as a SQL predicate over the struct column ``statistics``."""
        return " AND ".join(
            f"statistics.{name} {comparison} {bound!r}D"
            for name, comparison, bound in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the struct column ``statistics``."""
        terms = [
            f"IF({rule.sql}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-F.expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add document-level ``statistics`` and a ``score`` between 0 and 1, without a shuffle.

        Null and empty texts are scored on all-zero statistics. The score depends only on the text; other columns
        pass through.
        """
        stats_df = prefix_input_columns(docs, statistics=text_statistics("text"))
        return restore_input_columns(
            stats_df.withColumn("score", self.probability()), "statistics", "score"
        )

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [f"{weight:+.3f} if {rule.sql}" for rule, weight in by_magnitude]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    examples: DataFrame,
    label: str = "quality",
    trees: int = 20,
    depth: int = 3,
    lasso: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules that predict the binary ``label`` column from the text alone. A higher ``lasso`` keeps fewer rules.

    ``examples`` is a bounded sample from ``sample_labelled_examples``. If either class is missing, a warning is
    logged and the model scores every text with the smoothed fraction of positive examples.
    """
    train_df = examples.select(
        text_statistics("text").alias("statistics"),
        F.col(label).cast("double").alias("label"),
    )
    # The sample is bounded, so write it to one sorted file to make the forest independent of input partitioning.
    train_df = stored(
        train_df.repartition(1).sortWithinPartitions("statistics", "label")
    )
    try:
        n_pos, n_neg = train_df.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        prior = RuleEnsemble(math.log((n_pos + 1) / (n_neg + 1)), {})
        rules = (
            _generate_candidate_rules(train_df, trees, depth, seed)
            if n_pos and n_neg
            else []
        )
        if not rules:
            log.warning(
                "No rule separates the %d good from the %d poor examples; all texts score alike.",
                n_pos,
                n_neg,
            )
            return prior
        rule_features = F.expr(
            "array(" + ", ".join(f"IF({rule.sql}, 1D, 0D)" for rule in rules) + ")"
        )
        regression = LogisticRegression(
            regParam=lasso, elasticNetParam=1.0, standardization=False, tol=1e-5
        )
        model = regression.fit(
            train_df.select(array_to_vector(rule_features).alias("features"), "label")
        )
        weights = {
            rule: weight
            for rule, weight in zip(rules, model.coefficients.toArray().tolist())
            if weight
        }
        return RuleEnsemble(model.intercept, weights)
    finally:
        release(train_df)


def _generate_candidate_rules(
    train_df: DataFrame, trees: int, depth: int, seed: int
) -> list[Rule]:
    features = array_to_vector(F.array(*[f"statistics.{name}" for name in STATISTICS]))
    rf = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    forest = rf.fit(train_df.select(features.alias("features"), "label"))
    return sorted(
        {
            rule
            for tree in forest.trees
            for rule in _extract_path_rules(tree._java_obj.rootNode(), Rule())
        }
    )


def _extract_path_rules(node: JavaObject, path_rule: Rule) -> Iterator[Rule]:
    """Yield the decision path of every descendant of ``node`` as a rule."""
    if node.numDescendants():
        split = node.split()
        statistic = STATISTICS[split.featureIndex()]
        threshold = split.threshold()
        for comparison, child in (("<=", node.leftChild()), (">", node.rightChild())):
            rule = path_rule.narrowed(statistic, comparison, threshold)
            yield rule
            yield from _extract_path_rules(child, rule)
