"""Decide which URLs to keep: by host and path rules, else by a list of unwanted URLs.

The list is summed up in a Bloom filter of 256-bit blocks. Each URL sets and tests bits of one
block only, so the filter is a table of blocks that joins like any other. Only URLs that pass
it are compared with the list itself, which removes the filter's false hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulamart.session import cut_lineage

#: Listed URLs for each 256-bit block on average.
BLOCK_URLS = 16
#: 64-bit words of a block; each URL has two bits in every word.
WORDS = 4
#: Blocks of a filter that is small enough to be sent to all executors: 16 MB of bits.
SENT_BLOCKS = 1 << 19
#: Query parameters that only track visitors.
TRACKING = "utm_[^&=]*|ref|gclid|fbclid"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One form for the URLs of a page: no scheme, ``www.``, default port, fragment, tracking or closing slash.

    Null for a null URL and for one without ``://``.
    """
    host = F.regexp_replace(F.regexp_replace(url_host(url), r"^www\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"^({TRACKING})(=|$)")))
    query = F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")
    return F.when(F.instr(url, "://") > 0, F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), query))


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks))


def _bits(url: Column) -> list[Column]:
    """For each word of a block, the bits that stand for a URL."""
    chosen = F.xxhash64(url, F.lit("bits"))
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(chosen, 6 * i).bitwiseAND(63).cast("int"))
    return [bit(2 * i).bitwiseOR(bit(2 * i + 1)) for i in range(WORDS)]


def bloom_filter(urls: DataFrame) -> tuple[DataFrame, int]:
    """Blocks of a filter of column ``listed``, and how many there are when none is empty."""
    blocks = max(1, urls.count() // BLOCK_URLS)
    words = urls.select(_block(F.col("listed"), blocks).alias("block"), *(bits.alias(f"w{i}") for i, bits in enumerate(_bits(F.col("listed")))))
    return cut_lineage(words.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS))), "url-filter"), blocks


def listed_urls(pages: DataFrame, unwanted: DataFrame) -> DataFrame:
    """``pages`` with ``listed``: whether the list has a URL of the same canonical form.

    Both have a column ``url``. Null URLs are never listed; repeated rows are judged one by one.
    A filter of up to ``SENT_BLOCKS`` blocks is sent to all executors and tested as the pages are
    read; a larger one is joined. Only pages that pass it take part in the join with the list.
    """
    urls = cut_lineage(unwanted.select(canonical_url(F.col("url")).alias("listed")).where("listed is not null").distinct(), "url-list")
    blocks, n = bloom_filter(urls)
    kept = F.struct(*(F.col(f"`{name}`") for name in pages.columns if name != "listed"))
    own = pages.select(kept.alias("page"), canonical_url(F.col("url")).alias("canonical"))
    own = own.join(F.broadcast(blocks) if n <= SENT_BLOCKS else blocks, _block(F.col("canonical"), n) == blocks.block, "left")
    passes = F.col("canonical").isNotNull()
    for i, bits in enumerate(_bits(F.col("canonical"))):
        passes &= F.coalesce(blocks[f"w{i}"].bitwiseAND(bits) == bits, F.lit(False))
    own = own.select("page", "canonical", passes.alias("possible"))
    hits = own.where("possible").join(urls, F.col("canonical") == urls.listed, "left").select("page", urls.listed.isNotNull().alias("listed"))
    return hits.unionAll(own.where("not possible").select("page", F.lit(False))).select("page.*", "listed")


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.org/en/``, that fits a host or its domain and starts the path; else null."""
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, start = rule.split("/", 1)
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, unwanted: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``listed`` and ``verdict``: ``allow`` or ``block``.

    ``rules`` gives the verdict of each rule; a URL that no rule fits is blocked if it is
    listed. ``pages`` and ``unwanted`` have a column ``url``. A null URL, or one without
    ``://``, has an empty host and path, fits no rule and is allowed.
    """
    verdicts = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()),
                          F.when(F.col("listed"), F.lit("block")).otherwise("allow"))
    judged = listed_urls(pages.drop("host", "path", "rule", "verdict"), unwanted)
    return (judged.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
            .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).withColumn("verdict", verdicts))
