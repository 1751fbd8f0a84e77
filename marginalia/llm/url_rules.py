"""Judge URLs by allow and block rules on hosts and path prefixes.

A host's labels in reverse order make a key under which all subdomains of a host lie in
one interval. Each task sorts its URLs by that key and sweeps over them and the sorted
rules together, with a stack of the rule hosts whose intervals hold the current URL.
"""

from __future__ import annotations

import string
from bisect import bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginalia.llm.columns import add_column

#: Rules that one sweep holds in memory; more rules take more sweeps.
RULES_IN_SWEEP = 1_000_000
DEFAULT_VERDICT = "allow"

FOUND = "struct<rule:string,verdict:string>"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + F.lit(3))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case; empty if there is none."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: str) -> str:
    """The host's labels from the last to the first, each with a dot after it, so that a key starts with its parents' keys."""
    return "".join(f"{label}." for label in reversed(host.split(".")))


class RuleSweep:
    """Finds the longest fitting rule for URLs that come in the order of their host keys."""

    def __init__(self, rules: list[tuple[str, str, str]]):
        paths: dict[str, dict[str, tuple[str, str]]] = {}
        for host, path, verdict in sorted(rules):  # of equal rules, block comes last and counts
            paths.setdefault(host_key(host), {})[path] = (host + path, verdict)
        self.keys = sorted(paths)
        self.paths = [sorted(paths[k].items(), key=lambda x: -len(x[0])) for k in self.keys]
        self.at, self.stack, self.key = 0, [], ""

    def find(self, key: str, path: str) -> tuple[str, str] | None:
        if key < self.key:  # a new run of sorted URLs
            self.at, self.stack = 0, []
        self.key = key
        upto = bisect_right(self.keys, key, self.at)
        for k in range(self.at, upto):
            while self.stack and not self.keys[k].startswith(self.keys[self.stack[-1]]):
                self.stack.pop()
            self.stack.append(k)
        self.at = upto
        while self.stack and not key.startswith(self.keys[self.stack[-1]]):
            self.stack.pop()
        fits = (next((rule for prefix, rule in self.paths[k] if path.startswith(prefix)), None) for k in reversed(self.stack))
        return max(filter(None, fits), key=lambda rule: len(rule[0]), default=None)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the
    path starts with the rule's; the longest fitting rule decides (the longer host, if
    they are as long; block, if one rule has both verdicts). Without one, ``rule`` is null
    and the URL is allowed. Rules with a null are left out; null URLs have an empty host.
    """
    out = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    out = out.withColumns({"_found": F.lit(None).cast(FOUND), "_key": F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))})
    out = out.sortWithinPartitions("_key")
    context, block = pages.sparkSession.sparkContext, []
    for rule in rules.select("host", "path", "verdict").dropna().toLocalIterator():
        block.append(tuple(rule))
        if len(block) == RULES_IN_SWEEP:
            out, block = _sweep(out, context.broadcast(block)), []
    if block:
        out = _sweep(out, context.broadcast(block))
    return out.withColumns({"rule": F.col("_found.rule"), "verdict": F.coalesce("_found.verdict", F.lit(DEFAULT_VERDICT))}).drop("_found", "_key")


def _sweep(pages: DataFrame, rules) -> DataFrame:
    def start():
        sweep = RuleSweep(rules.value)

        def values(batch):
            out = []
            for key, path, before in zip(*(batch.column(c).to_pylist() for c in ("_key", "path", "_found")), strict=True):
                found = sweep.find(key, path)
                if found and (not before or len(found[0]) > len(before["rule"])):
                    before = {"rule": found[0], "verdict": found[1]}
                out.append(before)
            return out

        return values

    return add_column(pages, "_next", FOUND, start).drop("_found").withColumnRenamed("_next", "_found")
