"""URL rules by a cascade of Bloom filters.

The first filter holds the listed keys. Some keys of the corpus that aren't listed
pass it all the same; the second filter holds those, the third the listed keys that
pass the second, and so on until none is left. As every key that will be asked for
was there when the cascade was built, the answer is exact, and no table of keys has
to be joined: the filters are part of the expression.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.store import stored

#: Bits and hashes for each key of a filter; about one other key in 2,000 passes.
BITS_PER_KEY = 16
HASHES = 11


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """Every key under which a rule for this url could be listed: its host or a domain above, and a start of its path.

    Only domains with as many labels, and starts as long, as some rule has are made. They come by falling length of the domain.
    """
    hosts, paths = zip(*[rule.split("/", 1) if "/" in rule else (rule, None) for rule in rules or [""]], strict=True)
    labels = F.split(host, r"\.", -1)
    domains = [
        F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")) for n in sorted({h.count(".") + 1 for h in hosts}, reverse=True)
    ]
    starts = [F.substring(path, 1, n) for n in sorted({0 if p is None else len(p) + 1 for p in paths})]
    return F.array_distinct(F.array_compact(F.array(*[F.concat(d, s) for d in domains for s in starts])))


class BloomFilter:
    """A filter of the keys of ``keys``, whose number must be bounded: its bits become part of a plan."""

    def __init__(self, keys: DataFrame, count: int, seed: int) -> None:
        self.seed, self.words = seed, max(1, math.ceil(count * BITS_PER_KEY / 64))
        bits = keys.select(F.explode(F.array(*self._places(F.col("key")))).alias("bit"))
        found = bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 64).cast("int"))).alias("bits")
        )
        words = ["0"] * self.words
        for row in found.collect():
            words[row["word"]] = str(row["bits"])
        self.bits = F.split(F.lit(",".join(words)), ",").cast("array<bigint>")  # a literal once the plan is optimized

    def _places(self, key: Column) -> list[Column]:
        one, two = F.xxhash64(key, F.lit(self.seed)), F.xxhash64(F.lit(self.seed), key)
        size = F.lit(self.words * 64)
        return [F.pmod(F.pmod(one, size) + F.pmod(two, size) * i, size) for i in range(HASHES)]

    def may_hold(self, key: Column) -> Column:
        tests = [F.getbit(F.get(self.bits, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1 for at in self._places(key)]
        return reduce(Column.__and__, tests)


class Cascade:
    """Exact membership of the keys of ``universe`` in ``listed`` (both: key)."""

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        inside = listed.where("key IS NOT NULL").distinct()
        outside = universe.where("key IS NOT NULL").distinct().join(inside, "key", "left_anti")
        self.levels: list[BloomFilter] = []
        while count := inside.count():
            level = BloomFilter(inside, count, seed=len(self.levels))
            self.levels.append(level)
            inside, outside = stored(outside.where(level.may_hold(F.col("key"))), "url-keys"), inside

    def holds(self, key: Column) -> Column:
        """Whether ``key`` is listed. The first level that lacks it tells: the odd ones hold listed keys. Null isn't."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for k, level in reversed(list(enumerate(self.levels))):
            answer = F.when(level.may_hold(key), answer).otherwise(F.lit(k % 2 == 1))
        return key.isNotNull() & answer


def judge(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict.

    ``rules`` maps keys such as ``example.com/de/`` to ``block`` or ``allow``. A rule
    fits its host and all subdomains, if the url's path starts with the rule's. The
    longest that fits gives the verdict, of equally long ones the one with the longer
    host. A url that no rule fits is not listed, so it is allowed; its rule is null.
    A null url, or one without ``://``, has an empty host and path. Columns of the
    same names are replaced.
    """
    spark = pages.sparkSession
    parsed = pages.withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})
    keys = rule_keys(F.col("host"), F.col("path"), list(rules))
    universe = stored(parsed.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    listed = {
        verdict: Cascade(spark.createDataFrame([(k,) for k, v in rules.items() if v == verdict], "key string"), universe)
        for verdict in ("block", "allow")
    }
    fitting = F.filter(keys, lambda key: listed["block"].holds(key) | listed["allow"].holds(key))
    # keys come by falling host length, so the first of the longest has the longest host
    longest = F.array_max(F.transform(fitting, F.length))
    ruled = parsed.withColumn("rule", F.get(F.filter(fitting, lambda key: F.length(key) == longest), F.lit(0)))
    blocked = listed["block"].holds(F.col("rule"))
    return ruled.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
