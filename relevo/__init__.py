"""Relevance scoring of short-text collections on Spark.

The package turns raw collection folders of posts into cleaned token lists,
mines each collection's frequent word sets, labels posts from a chosen word
pattern, trains one cross-validated TF-IDF logistic regression per collection
and publishes relevance probabilities, with the evaluation, audit and
streaming jobs that surround that work.  Every step is a DataFrame plan.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
