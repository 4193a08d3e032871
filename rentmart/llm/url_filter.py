"""Allow and block rules for URLs, looked up in a trie.

A rule is a host and the beginning of a path. The trie runs over the labels of
the host from the last to the first, then over the segments of the path, so all
rules that fit a URL lie on one walk from the root and the last one met is the
most specific.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A trie takes about 300 bytes a rule, so this many fit a worker with ease.
TRIE_RULES = 500_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


class UrlTrie:
    """Rules ``(host, path, verdict)``; a later rule replaces an earlier one of the same host and path."""

    def __init__(self, rules):
        self.root: dict = {}
        for host, path, verdict in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            *segments, last = path.split("/")
            node = node.setdefault("/", {})  # no label holds a slash
            for segment in segments:
                node = node.setdefault(segment, {})
            # What follows the last slash may be the beginning of a segment.
            node.setdefault("/", {})[last] = (host + path, verdict)

    def find(self, host: str, path: str):
        """The rule with the longest host, then the longest path, that fits; or None."""
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            best = self._along(node.get("/"), path) or best
        return best

    @staticmethod
    def _along(node, path: str):
        best = None
        for segment in path.split("/"):
            if node is None:
                break
            ends = node.get("/", {})
            fitting = [e for e in ends if segment.startswith(e)] if len(ends) <= len(segment) else [
                segment[:n] for n in range(len(segment) + 1) if segment[:n] in ends]
            if fitting:
                best = ends[max(fitting, key=len)]
            node = node.get(segment)
        return best


def judge_urls(pages: DataFrame, rules: DataFrame, *, default: str = "allow", url_col: str = "url",
               trie_rules: int = TRIE_RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns host, path and verdict, one row for each host and
    path. A rule fits its host and all subdomains when the URL's path starts
    with the rule's; the longest host wins, then the longest path. Without a
    rule, ``rule`` is null and ``verdict`` is ``default``. Columns of these
    names in ``pages`` are replaced. More than ``trie_rules`` rules are not sent
    to the workers but joined by host, with the same result.
    """
    host, path = host_and_path(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    known = rules.select("host", "path", "verdict").limit(trie_rules + 1).collect()
    if len(known) > trie_rules:
        found = _joined(pages, rules)
    else:
        trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(known))

        @F.arrow_udf("rule string, verdict string")
        def find(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            hits = [trie.value.find(h, p) or (None, None) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
            return pa.StructArray.from_arrays(
                [pa.array([h[i] for h in hits], pa.string()) for i in (0, 1)], names=["rule", "verdict"])

        found = pages.withColumn("_found", find("host", "path"))
    return (found.withColumn("rule", F.col("_found.rule"))
            .withColumn("verdict", F.coalesce("_found.verdict", F.lit(default))).drop("_found"))


def _joined(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The same look-up as a join of every distinct URL's host suffixes with the rules."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("_of"), F.col("path").alias("_from"), F.col("verdict").alias("_says"))
    hits = (pages.select("host", "path").distinct().withColumn("_of", F.explode(suffixes)).join(rules, "_of")
            .where(F.col("path").startswith(F.col("_from"))).groupBy("host", "path")
            .agg(F.max_by(F.struct(F.concat("_of", "_from").alias("rule"), F.col("_says").alias("verdict")),
                          F.struct(F.length("_of"), F.length("_from"))).alias("_found")))
    return pages.join(hits, ["host", "path"], "left")
