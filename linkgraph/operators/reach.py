"""What can be reached by following links: distances, components and regions.

All of it rests on one operation, ``least_values``: values travel along links and
every page keeps the least that arrives. Each round sends on only what changed in
the round before. Jumps along chains are added to the links first, so that a
chain of a thousand pages takes ten rounds or so instead of a thousand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.numbered import NumberedGraph, kept_by
from linkgraph.settings import written_table


def with_jumps(links: DataFrame) -> DataFrame:
    """``src, dst, steps``: all links, and jumps of 2, 4, 8... steps along chains.

    A page with a single linker can only be reached through it, so jumps lead
    from such a page's linker's linker, and so on. They stand for real paths and
    add at most one row per page and doubling.
    """
    step = links.where("src <> dst").groupBy("dst").agg(F.min("src").alias("src"), F.count(F.lit(1)).alias("linkers"))
    jumps = written_table(step.where("linkers = 1").select("src", "dst", F.lit(1).cast("long").alias("steps")), "chain-jumps")
    every, longest = links.select("src", "dst", F.lit(1).cast("long").alias("steps")), jumps.count()
    length = 1
    # A ring of such pages has no end; a jump around all of it leads nowhere new.
    while length < longest:
        length *= 2
        before = jumps.select(F.col("src").alias("start"), F.col("dst").alias("src"))
        jumps = jumps.join(before, on="src").where("start <> dst")
        jumps = written_table(jumps.select(F.col("start").alias("src"), "dst", F.lit(length).cast("long").alias("steps")), "chain-jumps")
        if jumps.isEmpty():
            break
        every = every.union(jumps)
    return every


def least_values(links: DataFrame, starts: DataFrame) -> DataFrame:
    """``id, value``: the least start value plus steps on any path to a page, null where none leads.

    ``links`` has ``src, dst, steps``; ``starts`` has every page's ``id`` once,
    with a ``value`` where paths start. There is no limit on a path's length.
    The links stay in place by source; a round moves what changed and what arrives.
    Each round's state is written, so a lost executor costs one round at most.
    """
    state = written_table(starts.select("id", "value", F.col("value").isNotNull().alias("changed")), "least-values")
    links = kept_by(links, "src")
    while not state.where("changed").isEmpty():
        moving = state.where("changed").select(F.col("id").alias("src"), "value")
        arrived = moving.join(links, on="src").groupBy(F.col("dst").alias("id")).agg(F.min(F.col("value") + F.col("steps")).alias("new"))
        better = F.col("new").isNotNull() & (F.col("value").isNull() | (F.col("new") < F.col("value")))
        state = state.join(arrived, on="id", how="left").select(
            "id", F.when(better, F.col("new")).otherwise(F.col("value")).alias("value"), better.alias("changed")
        )
        state = written_table(state, "least-values")
    links.unpersist()
    return state.select("id", "value")


def clicks_from(graph: NumberedGraph, is_start: Column) -> DataFrame:
    """``id, value``: links to follow from the nearest page that ``is_start`` selects, null if none leads there."""
    return least_values(with_jumps(graph.links), graph.pages.select("id", F.when(is_start, F.lit(0).cast("long")).alias("value")))


def _scattered(number: Column) -> Column:
    """Another order of the ids without repeats, so that chains fall apart evenly."""
    for shift, bits in ((F.shiftleft, 21), (F.shiftrightunsigned, 35), (F.shiftleft, 4)):
        number = number.bitwiseXOR(shift(number, bits))
    return number


def _paths(links: DataFrame) -> DataFrame:
    return links.select("src", "dst", F.lit(0).cast("long").alias("steps"))


def strong_components(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component``: pages that reach each other share the smallest id among them.

    Every page takes the first page, in a scattered order, that reaches it. Those
    that also reach this page back, along pages with the same answer, are its
    component. The rest goes on with the links whose ends agree. Pages without a
    link in or out are components by themselves. The best linked page comes
    first in the order, so the largest component is mostly found at once.
    """
    links = written_table(links.where("src <> dst").select("src", "dst").distinct(), "open-links")
    ends = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out")).join(
        links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in")), on="id"
    )
    first = ends.orderBy(F.least("in", "out").desc(), "id").select("id").head()
    order = F.when(F.col("id") == F.lit(first["id"] if first else -1), F.lit(-(1 << 63))).otherwise(_scattered(F.col("id")))
    found = []
    while not links.isEmpty():
        inner = written_table(links.select(F.col("src").alias("id")).intersect(links.select(F.col("dst").alias("id"))), "open-pages")
        for end in ("src", "dst"):
            links = links.join(inner.select(F.col("id").alias(end)), on=end, how="left_semi")
        colours = least_values(_paths(links), inner.select("id", order.alias("value")))
        for end in ("src", "dst"):
            links = links.join(colours.select(F.col("id").alias(end), F.col("value").alias(f"{end}_colour")), on=end)
        links = written_table(links.where("src_colour = dst_colour").select("src", "dst"), "agreeing-links")
        back = _paths(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        reached = least_values(back, colours.select("id", F.when(order == F.col("value"), F.lit(0).cast("long")).alias("value")))
        members = written_table(reached.where("value is not null").select("id").join(colours, on="id"), "component-members")
        found.append(members.join(members.groupBy("value").agg(F.min("id").alias("component")), on="value").select("id", "component"))
        for end in ("src", "dst"):
            links = links.join(members.select(F.col("id").alias(end)), on=end, how="left_anti")
        links = written_table(links, "open-links")
    linked = pages.select(F.col("id"), F.col("id").alias("component"))
    if not found:
        return linked
    together = found[0]
    for part in found[1:]:
        together = together.union(part)
    together = together.where("id <> component").withColumnRenamed("component", "shared")
    return linked.join(together, on="id", how="left").select("id", F.coalesce("shared", "component").alias("component"))


def bow_tie(graph: NumberedGraph) -> DataFrame:
    """``id, component, component_pages, region`` of every page, seen from the largest component.

    Regions: ``core``; ``in`` reaches the core; ``out`` is reached from it;
    ``tendril`` is connected to it only against the links' direction; ``island``
    isn't. Among equally large components the one with the smallest title is the core.
    """
    links = written_table(with_jumps(graph.links).select("src", "dst"), "links-with-jumps")
    parts = written_table(strong_components(graph.pages, links), "strong-components")
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("component_pages"))
    core = sizes.orderBy(F.desc("component_pages"), "component").select("component").head()
    if core is None:
        return parts.select("id", "component", F.lit(0).cast("long").alias("component_pages"), F.lit("").alias("region"))
    in_core = F.col("component") == F.lit(core["component"])
    # Three copies of the graph are searched at once: along the links, against them, and both ways.
    forward, backward = F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ways = F.array(*(F.struct(F.lit(copy).alias("copy"), way.alias("way")) for copy, way in ((0, forward), (1, backward), (2, forward), (2, backward))))
    copied = links.select(F.inline(ways)).select(*((F.col(f"way.{end}") * 3 + F.col("copy")).alias(end) for end in ("src", "dst")))
    starts = parts.select("id", F.when(in_core, F.lit(0).cast("long")).alias("value"), F.explode(F.array(*map(F.lit, range(3)))).alias("copy"))
    reached = least_values(_paths(copied), starts.select((F.col("id") * 3 + F.col("copy")).alias("id"), "value"))
    ways = reached.where("value is not null").groupBy(F.expr("id div 3").alias("id")).agg(
        *(F.max(F.col("id") % 3 == copy).alias(name) for copy, name in enumerate(("out", "in", "near")))
    )
    region = F.when(in_core, "core").when(F.col("in"), "in").when(F.col("out"), "out").when(F.col("near"), "tendril").otherwise("island")
    return parts.join(sizes, on="component").join(ways, on="id", how="left").select("id", "component", "component_pages", region.alias("region"))
