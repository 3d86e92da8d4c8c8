"""Prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so it is evaluated once, however many downstream filters and columns reference it.

    Catalyst's predicate pushdown inlines a projected expression into each predicate, which would
    parse the same text repeatedly. A filter on a generator's output cannot be pushed below it.
    """
    return explode(array(expr))
