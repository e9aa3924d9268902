"""Counting the work that an operator does."""

from contextlib import contextmanager
from unittest import mock

from pyspark.sql import functions as F

from itemflow.llm.support.tiles import deal_tiles
from itemflow.plans.materialize import checkpoint_reliably


@contextmanager
def comparisons_in(module):
    """Gather, for each time that a module deals tiles, how many pairs of a probe and a resident they hold."""
    totals = []

    def counting(*arguments):
        tiled = checkpoint_reliably(deal_tiles(*arguments))
        areas = tiled.groupBy("tile").agg(
            (F.count_if("probes") * F.count_if("resides")).alias("pairs")
        )
        totals.append(areas.agg(F.sum("pairs")).first()[0] or 0)
        return tiled

    with mock.patch.object(module, "deal_tiles", counting):
        yield totals
