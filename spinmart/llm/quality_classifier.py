"""Score document quality with a sparse rule ensemble over text statistics.

Follows Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every path from the
root of a shallow tree is a conjunction of threshold conditions, and lasso logistic regression
selects the predictive ones. The model compiles to a column expression, so scoring is a plain scan.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spinmart.llm import tables
from spinmart.llm.columns import bind, packed, unpack_rows
from spinmart.llm.text_statistics import STATISTICS, statistic, text_counts
from spinmart.storage.scratch import Scratch

MAX_TRAINING_ROWS = 20_000

# A conjunction of (statistic, operator, threshold) conditions. The operator is "<=" or ">".
type Rule = tuple[tuple[str, str, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add or replace `output_col` with the probability of label 1. Null is scored as empty."""
        terms = [
            f"IF({_rule_to_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        log_odds = F.expr(" + ".join([f"{self.intercept!r}D", *terms]))
        featurized = packed(docs, statistics=_compute_statistics(text_col))
        return unpack_rows(featurized, **{output_col: 1 / (1 + F.exp(-log_odds))})

    def to_json(self) -> str:
        """Serialize the model to human-readable JSON that `from_json` can load."""
        rules = [
            {"weight": weight, "if": rule} for rule, weight in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules})

    @classmethod
    def from_json(cls, json_str: str) -> "RuleEnsemble":
        """Deserialize a model produced by `to_json`."""
        model = json.loads(json_str)
        weights = {
            tuple(map(tuple, rule["if"])): rule["weight"] for rule in model["rules"]
        }
        return cls(model["intercept"], weights)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 20,
    max_depth: int = 4,
    reg_param: float = 0.003,
) -> RuleEnsemble:
    """Train a rule ensemble on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label`).

    Uses at most `max_training_rows` labeled rows, sampled by ID hash. Null IDs and labels other
    than 0 and 1 are ignored. Duplicate labels count once, and conflicting labels are both kept. If
    either class is missing, returns an intercept-only model of the smoothed class prior.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "label"]
    sampled_labels = (
        valid_labels.select("doc_id", "label")
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_training_rows)
    )
    labeled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurized = labeled.select(
        "doc_id", "label", _compute_statistics("text").alias("statistics")
    )

    with Scratch(docs.sparkSession, "quality-model") as scratch:
        # Documents may share an ID, so reapply the row limit after the join.
        ordered = scratch.save(featurized).orderBy(*sort_keys, "statistics")
        sample = scratch.save(ordered.limit(max_training_rows))
        n_rows, n_positive = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        rules = (
            _generate_candidate_rules(sample, num_trees, max_depth)
            if 0 < n_positive < n_rows
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_rows - n_positive + 1)), {}
            )
        lasso = LogisticRegression(
            regParam=reg_param, elasticNetParam=1.0, maxIter=60, tol=1e-5
        )
        model = lasso.fit(
            scratch.save(
                _build_training_examples(sample, [_rule_to_sql(rule) for rule in rules])
            )
        )

    weights = {
        rule: float(weight) for rule, weight in zip(rules, model.coefficients) if weight
    }
    return RuleEnsemble(model.intercept, weights)


def _compute_statistics(text_col: str) -> Column:
    return bind(
        text_counts(text_col),
        lambda counts: F.struct(
            *(statistic(counts, name).alias(name) for name in STATISTICS)
        ),
    )


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(
        f"statistics.{name} {op} {threshold!r}D" for name, op, threshold in rule
    )


def _build_training_examples(sample: DataFrame, feature_exprs: list[str]) -> DataFrame:
    values = F.expr(f"CAST(array({', '.join(feature_exprs)}) AS array<double>)")
    return sample.select(
        array_to_vector(values).alias("features"), F.col("label").cast("double")
    )


def _generate_candidate_rules(
    sample: DataFrame, num_trees: int, max_depth: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=0
    )
    model = forest.fit(
        _build_training_examples(sample, [f"statistics.{name}" for name in STATISTICS])
    )
    return sorted(
        {
            rule
            for tree in model.trees
            for rule in _extract_tree_rules(tree._java_obj.rootNode(), {})
        }
    )


def _extract_tree_rules(node, bounds: dict[tuple[str, str], float]) -> Iterator[Rule]:
    """Yield a rule per non-root node. Deeper bounds are tighter, so they replace earlier ones."""
    if bounds:
        yield tuple(
            sorted((name, op, threshold) for (name, op), threshold in bounds.items())
        )
    if node.numDescendants():
        name = STATISTICS[node.split().featureIndex()]
        threshold = node.split().threshold()
        yield from _extract_tree_rules(
            node.leftChild(), {**bounds, (name, "<="): threshold}
        )
        yield from _extract_tree_rules(
            node.rightChild(), {**bounds, (name, ">"): threshold}
        )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels with a third of the IDs held out, then score every document.

    An ID is held out if the CRC-32 of its string form is 1 modulo 3. Null IDs are never held out.
    """
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    labels = tables.labels(spark, data_dir).select(
        "doc_id", F.col("quality").alias("label")
    )
    scored = fit(docs, labels.filter(~is_held_out)).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
