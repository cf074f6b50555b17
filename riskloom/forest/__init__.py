"""Train, tune, score and explain random forests on Spark, with the trees stored as tables.

Spark ML's random forest is unsuitable for these jobs. It does not support missing values or a minimum
node size for splitting, does not expose its bootstrap samples for out-of-bag scoring, cannot load trees
from a table, and needs a separate fit for every parameter combination and fold of a grid search.
"""
