import random
import re

from shelfsync.llm.url_filter import Vocabulary, judge_urls, plural, term_weight


def test_hosts_paths_and_rules(spark):
    cases = [
        ("HTTPS://A.Example.NET/en/x?q=1", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("https://a.example.net/de/x", "a.example.net", "/de/x", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("http://net?x=/", "net", "", None, "allow"),
        ("http://x.org/fr/a#b?c", "x.org", "/fr/a", "org/fr/", "allow"),
        ("http://É.ORG#/fr/", "É.org", "", None, "allow"),
        ("a://b://c/d", "b:", "//c/d", None, "allow"),
        ("no address", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
        ("http://shop.example.com/en/discount-viagra", "shop.example.com", "/en/discount-viagra", None, "block"),
        ("http://x.com/\nbonus-casino?win", "x.com", "/\nbonus-casino", None, "block"),
        ("http://x.com/casinos/bonuses", "x.com", "/casinos/bonuses", None, "block"),
        ("http://roulettes.x.com/promo", "roulettes.x.com", "/promo", None, "block"),
    ]
    pages = spark.createDataFrame([(i, c[0], "kept", "old") for i, c in enumerate(cases)] * 2, "page_id int, url string, html string, Verdict string")
    got = judge_urls(pages)
    assert got.columns == ["page_id", "url", "html", "host", "path", "term_weight", "rule", "verdict"]
    rows = got.collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["page_id"]][1:], r["url"]
    assert judge_urls(pages.limit(0)).count() == 0


def test_distinct_soft_terms_add_up_and_must_stand_alone():
    terms = Vocabulary(strict=("bad",), soft={"win": 1, "free": 2}, limit=3).automaton()
    assert term_weight("/win/win/win", terms) == 1
    assert term_weight("/win-free", terms) == 3
    assert term_weight("/winner/freedom/badge", terms) == 0
    assert term_weight("bad", terms) == 3


def test_plurals_count_as_their_singular():
    terms = Vocabulary(strict=("bad",), soft={"bonus": 1, "bet": 2, "lottery": 4, "slots": 8}, limit=16).automaton()
    assert [term_weight(a, terms) for a in ("/bonuses", "/bets", "/lotteries", "/slots", "/bads")] == [1, 2, 4, 8, 16]
    assert term_weight("/bet/bets", terms) == 2
    assert term_weight("/betst/abets", terms) == 0


def test_weights_equal_a_plain_search_for_every_term():
    rng, vocabulary = random.Random(6), Vocabulary()
    weights = vocabulary.soft | dict.fromkeys(vocabulary.strict, vocabulary.limit)
    terms = vocabulary.automaton()
    forms = {plural(term): term for term in weights} | {term: term for term in weights}
    words = [*forms, "x", "news", "é"]
    for _ in range(2000):
        address = "".join(rng.choice(words) + rng.choice(["/", "-", ".", "", "s/", "1"]) for _ in range(4))
        alone = lambda form: re.search(rf"(?<![^\W_]){re.escape(form)}(?![^\W_])", address)
        found = {term for form, term in forms.items() if alone(form)}
        assert term_weight(address, terms) == sum(weights[t] for t in found), address
