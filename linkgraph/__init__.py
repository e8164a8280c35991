"""linkgraph: rank the pages of a large link graph with Spark DataFrames.

The library reads adjacency lines (``page link link ...``) or a structured
crawl of page titles and link rows, removes links to pages that do not exist,
builds forward and backward link tables, runs a fixed number of damped
random-surfer rounds and reports the important pages. Every step is a
DataFrame-in, DataFrame-out function, so Catalyst plans, prunes and
parallelises the whole run.
"""
from linkgraph.settings import DAMPING, MIN_RANK, ROUNDS, SNAPSHOTS

__all__ = [
    "DAMPING",
    "MIN_RANK",
    "ROUNDS",
    "SNAPSHOTS",
]
