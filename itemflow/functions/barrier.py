"""An optimization barrier that stops Catalyst from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator, which must be selected as a top-level column.

    To push down a filter or trace a join key, Catalyst inlines a projected expression at every
    reference. That parses a document once per predicate, and makes the plan grow exponentially when
    chained projections each reference the previous one several times. Generators are not inlined.
    """
    return F.explode(F.array(value))
