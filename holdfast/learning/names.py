"""Churn model names, ordered from most to least interpretable. Ties are broken in favor of the earlier model."""

LOGISTIC_REGRESSION = "logistic_regression"
DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"

MODEL_NAMES = (LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST, BOOSTED_TREES)
