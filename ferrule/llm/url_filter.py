"""Filtering URLs by host and path rules and by a list of known URLs.

The list is folded into a blocked Bloom filter: each URL sets eight bits in one
block of 256. Most pages miss a bit and are cleared at once; only possible hits
are joined with the list itself, which removes the false positives. Everything is
DataFrame and SQL work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of filter per listed URL; about one false positive in a thousand.
BITS_PER_KEY = 16
#: Filters up to this size are copied to every executor; larger ones are joined by block.
BROADCAST_BYTES = 64 << 20
_LANES = ["lane0", "lane1", "lane2", "lane3"]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TRACKING = "^(utm_[^=]*|ref|gclid|fbclid)(=|$)"


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``, or an empty string."""
    return F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; empty without ``://``."""
    found = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(found, _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One spelling for a page's URLs: no scheme, fragment, tracking parameters, final
    slash, or leading ``www.`` and ``m.``; other parameters in order. Null for null."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.sort_array(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING))), "&")
    place = F.concat(F.regexp_replace(host(url), r"^(www|m)\.|:(80|443)$", ""), F.regexp_replace(path(url), "/+$", ""))
    return F.when(url.isNotNull(), F.concat(place, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _lanes(key: Column) -> list[Column]:
    """Two bits in each of the block's four 64-bit lanes."""
    h = F.xxhash64(key, F.lit("bits"))
    bit = [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(8)]
    one = lambda b: F.call_function("shiftleft", F.lit(1).cast("bigint"), b)
    return [one(bit[2 * i]).bitwiseOR(one(bit[2 * i + 1])) for i in range(4)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_filter(keys: DataFrame, column: str, blocks: int) -> DataFrame:
    """Blocks in use: ``block`` and its four lanes."""
    return (keys.where(F.col(column).isNotNull()).groupBy(_block(F.col(column), blocks).alias("block"))
            .agg(*[F.bit_or(bits).alias(lane) for bits, lane in zip(_lanes(F.col(column)), _LANES)]))


def split_by_filter(rows: DataFrame, column: str, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be among ``keys``, and those where it surely isn't.

    The first part holds all true hits and few others, so that only it has to be joined
    with the keys. Nulls are in the second. ``rows`` may have any other columns.
    """
    blocks = max(1, keys.count() * BITS_PER_KEY // 256)
    mark = "_"                                           # the filter's columns start like none of the rows'
    while any(c.startswith(mark) for c in rows.columns):
        mark += "_"
    filter_ = bloom_filter(keys, key, blocks)
    filter_ = filter_.select([F.col(c).alias(mark + c) for c in filter_.columns])
    if blocks * 40 <= BROADCAST_BYTES:
        filter_ = F.broadcast(filter_)
    may_hit = reduce(lambda a, b: a & b, [F.col(mark + lane).bitwiseAND(bits) == bits
                                          for bits, lane in zip(_lanes(F.col(column)), _LANES)],
                     F.col(column).isNotNull() & (_block(F.col(column), blocks) == F.col(mark + "block")))
    return rows.join(filter_, may_hit, "left_semi"), rows.join(filter_, may_hit, "left_anti")


def matching_rule(host_: str, path_: str, rules: list[tuple[str, str, str]]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, or null.

    A rule ``(verdict, host, path)`` fits its host and all subdomains when the URL's
    path starts with the rule's.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, h, p in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        here = (((F.col(host_) == h) | F.col(host_).endswith("." + h)) & F.col(path_).startswith(p))
        fits = F.when(here, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame) -> DataFrame:
    """A verdict for every row of ``pages(page_id, url)``: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides. Where none fits, a page is blocked if its
    canonical URL is that of a row of ``listed(url)``, else allowed. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Repeated pages and
    repeated list entries change nothing.
    """
    known = listed.select(canonical(F.col("url")).alias("listed_url")).where("listed_url <> ''").distinct()
    judged = pages.select("page_id", "url").select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
        canonical(F.col("url")).alias("page_url")).withColumn("fits", matching_rule("host", "path", rules))
    open_urls = judged.where("fits is null and page_url <> ''").select("page_url").distinct()
    hits = (split_by_filter(open_urls, "page_url", known, "listed_url")[0]
            .join(known, F.col("page_url") == F.col("listed_url"), "left_semi")
            .select(F.col("page_url").alias("hit")))
    return (judged.join(hits, F.col("fits").isNull() & (F.col("page_url") == F.col("hit")), "left")
            .select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                    F.coalesce("fits.verdict", F.when(F.col("hit").isNotNull(), "block").otherwise("allow")).alias("verdict")))
