"""URL filter: listed rules first, then a weighted vocabulary of terms.

A rule names a host and a path prefix, like ``example.com/de/``; it holds for
the host and all its subdomains, and the longest rule that fits decides. Other
urls are searched for the vocabulary in one pass with an Aho-Corasick automaton,
from scheme to fragment and with percent escapes decoded.
A term counts only as a whole word, so ``essex`` holds no ``sex``. One strict
term, or ``MIN_SOFT`` different soft terms, block the url.

A url that is null or has no ``://`` has an empty host and path and fits no rule;
its terms count all the same. Repeated rows are judged alike, and further columns of
the pages are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.text import ascii_lower, read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Words that hardly ever stand in the address of a page worth keeping.
STRICT_TERMS = """
    bdsm bukkake camgirl camgirls camsex casino casinos cialis cumshot deepfakes escort escorts fetish gangbang hentai hookup hookups
    jackpot jackpots levitra masturbation milf milfs onlyfans porn porno pornos pornstar pornstars roulette sexcam sexcams sexshop
    sextape spam spambot sportsbook stripchat striptease swingers torrentz upskirt viagra voyeur warez webcamsex xxx
""".split()
#: Words that are harmless alone and telling together.
SOFT_TERMS = """
    ads adult adults adserver affiliate amateur babes banner bet bets betting bingo bonus brides cams cheap clickbait coupon coupons
    crack cracked dating deals discount erotic erotica free gambling hack hot keygen lingerie loan loans lottery naked nude nudes
    payday pharmacy pills poker popup popunder promo replica serial sex sexy singles slot slots steroids teens torrent track tracker
    tracking voucher wager webcam
""".split()
MIN_SOFT = 2


def automaton(strict: list[str] = STRICT_TERMS, soft: list[str] = SOFT_TERMS) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            found.add_word(term, (term, is_strict))
    found.make_automaton()
    return found


def count_terms(text: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """How many different strict and soft terms stand in ``text`` as whole words."""
    strict, soft = set(), set()
    for end, (term, is_strict) in terms.iter(text):
        start = end - len(term) + 1
        if not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
            (strict if is_strict else soft).add(term)
    return len(strict), len(soft)


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES, strict: list[str] = STRICT_TERMS,
               soft: list[str] = SOFT_TERMS, min_soft: int = MIN_SOFT) -> DataFrame:
    """page_id, host, path, the deciding rule, n_strict, n_soft and the verdict for every row of ``pages``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group), F.lit(""))

    parsed = pages.select("page_id", ascii_lower(part(1)).alias("host"), part(2).alias("path"), "url")
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = rule.partition("/")
        inside = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fitting = F.when(inside & F.col("path").startswith(f"/{path}"), rule).otherwise(fitting)

    @F.pandas_udf("strict int, soft int")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = automaton(strict, soft)
        for batch in batches:
            yield pd.DataFrame([count_terms(unquote(url or "").lower(), terms) for url in batch], columns=["strict", "soft"])

    searched = parsed.withColumn("rule", fitting).withColumn("terms", counts("url"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    blocked = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= min_soft)
    return searched.select("page_id", "host", "path", "rule", F.col("terms.strict").alias("n_strict"), F.col("terms.soft").alias("n_soft"),
                           F.coalesce(by_rule, F.when(blocked, "block").otherwise("allow")).alias("verdict"))


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule or terms."""
    return judge_urls(read_table(spark, folder, "pages"))
