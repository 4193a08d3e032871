"""How filters interact: what each one removes in every order they could run in.

Which filters a document fails is all that matters, so documents are counted by
that set first, and the rest works on those counts. The states of a run are the
subsets of filters applied so far; applying one more is an edge of the lattice
of subsets. The numbers of ways that lead to the start of an edge and onward
from its end, multiplied, say how many orders pass through it. What an edge
removes, weighted so and summed, is the filter's Shapley value; the steps of any
one order are a path over the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_FILTERS = 7  # 5,040 orders


def edge_orders(n: int) -> dict[tuple[int, int], int]:
    """For each edge (filters applied so far, filter applied next), as bits: how many of the n! orders take it."""
    states, bits = range(1 << n), [1 << i for i in range(n)]
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    for state in states[1:]:
        reaching[state] = sum(reaching[state ^ bit] for bit in bits if state & bit)
    for state in reversed(states[:-1]):
        leaving[state] = sum(leaving[state | bit] for bit in bits if not state & bit)
    return {(state, bit): reaching[state] * leaving[state | bit] for state in states for bit in bits if not state & bit}


def repeats_earlier(docs: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """Replace the text by a boolean ``name``: whether a row with a smaller id has the same text.

    A null text equals an empty one; a null id comes after all others. Rows meet
    their text's first id on text and id together, so a text that very many rows
    share is spread over all tasks.
    """
    keyed = docs.withColumn("_digest", F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)))
    firsts = (keyed.groupBy(F.col("_digest").alias("_of")).agg(F.min(id_col).alias("_first")).withColumn("_is_first", F.lit(True)))
    return (keyed.drop(text_col).join(firsts, (F.col("_digest") == F.col("_of")) & F.col(id_col).eqNullSafe(F.col("_first")), "left")
            .withColumn(name, F.col("_is_first").isNull()).drop("_digest", "_of", "_first", "_is_first"))


def audit_filters(rows: DataFrame, filters: dict[str, Column], losses: dict[str, Column], part: Column) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``filters`` gives each filter's one-letter name and the condition on which a
    row fails it (null: it passes); at most MOST_FILTERS of them. ``losses``
    names conditions whose rows are counted among those removed. Columns: part,
    filter_order, step (from 1; the filter is that letter of the order), kept,
    removed, redundant (fail the filter but went before), unique_fails (fail no
    other filter), one for each of ``losses``, and shapley (rows removed by the
    filter, summed over all orders). A null part is the empty string. No rows
    give no rows.
    """
    if not 0 < len(filters) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited")
    names = "".join(filters)
    failed = sum((F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    counts = (rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"))
              .agg(F.count("*").alias("n"), *(F.count_if(c).alias(name) for name, c in losses.items())))

    state, bit, fails = F.col("edge.state"), F.col("edge.bit"), F.col("failed")
    before, here = fails.bitwiseAND(state) != 0, fails.bitwiseAND(bit) != 0
    edges = F.array(*(F.struct(F.lit(s).alias("state"), F.lit(b).alias("bit"), F.lit(w).cast("long").alias("orders"))
                      for (s, b), w in edge_orders(len(filters)).items()))

    def total(of: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0))

    flow = (counts.withColumn("edge", F.explode(edges)).groupBy("part", "edge")
            .agg(total("n", ~before & ~here).alias("kept"), total("n", ~before & here).alias("removed"),
                 total("n", before & here).alias("redundant"), total("n", fails == bit).alias("unique_fails"),
                 *(total(name, ~before & here).alias(name) for name in losses))
            .withColumn("shapley", F.sum(F.col("edge.orders") * F.col("removed")).over(Window.partitionBy("part", "edge.bit"))))

    steps = [("".join(names[i] for i in order), k + 1, sum(1 << i for i in order[:k]), 1 << order[k])
             for order in permutations(range(len(names))) for k in range(len(names))]
    steps = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, state int, bit int")
    return (flow.join(F.broadcast(steps), (F.col("state") == F.col("edge.state")) & (F.col("bit") == F.col("edge.bit")))
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"))
