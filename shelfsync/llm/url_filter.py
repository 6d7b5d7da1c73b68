"""Block web pages by their address: host and path rules first, a weighted vocabulary for the rest.

One Aho-Corasick pass over the address finds every vocabulary term. A hit counts only where it stands
alone, with no letter or digit on either side. The plural of a term counts as the term. One strict term blocks
the page; soft terms block it once the weights of the distinct ones found reach the limit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.llm.common import ascii_lower, read_corpus, without


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def plural(term: str) -> str:
    """The regular English plural of a term; one that is a plural already stays as it is."""
    if re.search(r"[^su]s$", term):
        return term
    if re.search(r"[^aeiou]y$", term):
        return term[:-1] + "ies"
    return term + ("es" if re.search(r"(s|x|z|ch|sh)$", term) else "s")


#: Terms that hardly stand in the address of a harmless page, in English, German, French and Spanish.
STRICT = (
    "porn porno pornstar xxx hentai milf camgirl camgirls blowjob creampie gangbang bukkake upskirt escorts pornos "
    "pornographie pornofilm pornofilme sexfilm sexfilme nackedeis porno-gratuit peliculas-porno "
    "warez keygen serialz nulled cracked-software viagra-online cialis-online"
).split()
#: Terms that name a topic to block but also occur elsewhere: gambling, sex, drugs sold by spam, piracy.
TOPICS = (
    "bet betting bookmaker casino jackpot lottery poker roulette slots baccarat sportsbook "
    "wetten sportwetten spielautomat spielautomaten glücksspiel paris-sportifs machines-a-sous apuestas tragaperras ruleta "
    "sex sexy erotic erotica erotik erotique erotico nude nudes naked fetish stripper webcam-girls sexe sexo "
    "viagra cialis levitra xanax tramadol pills steroids potenzmittel pilules pastillas "
    "torrent crack payday"
).split()
#: Words of advertising and of those topics that are common on other pages.
COMMON = (
    "adult bonus cheap dating discount download free gratis gratuit hot instant loan offer prize promo singles "
    "spam spin win winner billig bonos descuento gewinn kostenlos kredit premio prestamo rencontre"
).split()


@dataclass(frozen=True)
class Vocabulary:
    """Lower-case terms. ``soft`` gives each term's weight; ``limit`` is the weight that blocks a page.

    Terms that name a topic to block weigh 2, and words that are common elsewhere weigh 1.
    """

    strict: tuple[str, ...] = tuple(STRICT)
    soft: dict[str, int] = field(default_factory=lambda: dict.fromkeys(TOPICS, 2) | dict.fromkeys(COMMON, 1))
    limit: int = 3

    def automaton(self) -> ahocorasick.Automaton:
        terms = ahocorasick.Automaton()
        weights = {**self.soft, **dict.fromkeys(self.strict, self.limit)}
        listed = {term: term for term in weights}
        for form, term in ({plural(term): term for term in weights} | listed).items():
            terms.add_word(form, (len(form), term, weights[term]))
        terms.make_automaton()
        return terms


def term_weight(address: str, terms: ahocorasick.Automaton) -> int:
    """The summed weights of the distinct terms that stand alone in ``address``."""
    found = {}
    for end, (length, term, weight) in terms.iter(address):
        start = end + 1 - length
        if not (address[start - 1:start].isalnum() or address[end + 1:end + 2].isalnum()):
            found[term] = weight
    return sum(found.values())


def vocabulary_weight(url: Column, vocabulary: Vocabulary) -> Column:
    @F.pandas_udf("int")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = vocabulary.automaton()
        for urls in batches:
            yield pd.Series([term_weight(u.lower(), terms) if u else 0 for u in urls], dtype="int32")

    return weigh(url)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, null if none fits."""
    best = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host), len(r.path))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        best = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(best)
    return best


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, vocabulary: Vocabulary | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``term_weight`` and ``verdict`` to every row; columns so named are replaced.

    A null address, or one without ``://``, has an empty host and path, so no rule fits it; its verdict
    comes from its terms alone, and a null or empty address has none and is allowed. Repeated rows get
    equal verdicts; an empty table stays empty.
    """
    vocabulary = vocabulary or Vocabulary()
    rows = without(pages, "host", "path", "rule", "term_weight", "verdict")
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    rows = rows.withColumns({"host": ascii_lower(part(1)), "path": part(2),
                             "term_weight": vocabulary_weight(F.col("url"), vocabulary)})
    rule = match_rule(F.col("host"), F.col("path"), rules)
    by_terms = F.when(F.col("term_weight") >= vocabulary.limit, "block").otherwise("allow")
    return rows.withColumns({"rule": rule["rule"], "verdict": F.coalesce(rule["verdict"], by_terms)})


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    judged = judge_urls(read_corpus(spark, folder, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "term_weight")
