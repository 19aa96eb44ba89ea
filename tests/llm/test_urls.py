import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from gatehouse.llm import jobs
from gatehouse.llm.urls import (
    Lexicon,
    Rule,
    classify_urls,
    learn_lexicon,
    train_url_model,
)
from gatehouse.plans.inspection import PlanReport
from gatehouse.sources.local import create_local_dataframe
from tests.llm.support import run_spec_sql, with_clashing_columns
from tests.support import assert_rows_equal

# All URLs in this file are synthetic test data.
WORDS = "free casino bets lucky spin city library news garden pen is island land test".split()
LEXICON = Lexicon.of(dict.fromkeys(WORDS, 10) | {"island": 50})


def pages(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id long, url string")


def test_segmentation_finds_minimum_cost_split():
    def compute_cost(words):
        unknown_cost = LEXICON.unknown_cost
        return sum(
            LEXICON.costs.get(w, unknown_cost + len(w) * math.log(10)) for w in words
        )

    assert LEXICON.segment("freecasinobets") == ["free", "casino", "bets"]
    assert LEXICON.segment("cityqzxlibrary") == ["city", "qzx", "library"]
    for name in ["penisland", "isisland", "xfreexspin", "q", "newsnew"]:
        split_patterns = product(["", " "], repeat=len(name))
        splits = (
            "".join(map(str.__add__, name, pattern)).split()
            for pattern in split_patterns
        )
        assert compute_cost(LEXICON.segment(name)) == pytest.approx(
            min(map(compute_cost, splits))
        )


def test_lexicon_counts_words_across_all_texts(spark):
    texts = create_local_dataframe(
        spark, zip(["Red fox, red hen", "red-hen 42", None, "hen"]), "text string"
    )
    lexicon = learn_lexicon(texts, known_words=["owl"], min_count=2)
    assert lexicon == Lexicon.of({"red": 3, "hen": 3, "owl": 2})


def test_probabilities_match_multinomial_naive_bayes(spark):
    urls = [
        "x://freecasino.test/bets",
        "x://luckyspin.test/",
        "x://citynews.test/free/free",
    ] * 2
    model = train_url_model(pages(spark, urls), LEXICON, blocked=col("page_id") % 3 < 2)
    blocked = Counter("free casino test bets lucky spin test".split() * 2)
    allowed = Counter("city news test free free".split() * 2)

    def joint_likelihood(prior, counts):
        total = counts.total() + 0.1 * len(blocked | allowed)
        return prior * math.prod(
            (counts[w] + 0.1) / total for w in ["free", "free", "test"]
        )

    expected = joint_likelihood(2, blocked) / (
        joint_likelihood(2, blocked) + joint_likelihood(1, allowed)
    )
    assert model.probability(["free", "free", "test", "unseen"]) == pytest.approx(
        expected
    )


def test_model_generalises_beyond_blocklisted_words(spark):
    training_urls = [
        "x://luckyspincasino.test",
        "x://spinbets.test/lucky",
        "x://citylibrary.test/news",
    ] * 5
    model = train_url_model(pages(spark, training_urls), LEXICON)
    holdout_df = pages(spark, ["x://spinlucky.test/", "x://librarynews.test/city"])
    classified_df = classify_urls(holdout_df, [], model)
    assert [row.verdict for row in sorted(classified_df.collect())] == [
        "block",
        "allow",
    ]
    assert PlanReport.of(classified_df).shuffles == 0


def test_decodes_percent_encoding_and_punycode_before_classifying(spark):
    lexicon = Lexicon.of(dict.fromkeys([*WORDS, "glück"], 10))
    model = train_url_model(
        pages(spark, ["x://glückcasino.test", "x://citynews.test"]), lexicon
    )
    cases = [
        ("x://test/%63%61%73%69%6E%6F", ["test", "casino"], "block"),
        ("x://test/Gl%C3%BCck", ["test", "glück"], "block"),
        ("x://XN--glckspin-75a.test", ["glück", "spin", "test"], "block"),
        ("x://xn--9.test/%FFnews%", ["xn", "test", "news"], "allow"),
    ]
    rows = sorted(
        classify_urls(pages(spark, [case[0] for case in cases]), [], model).collect()
    )
    assert [(row.words, row.verdict) for row in rows] == [case[1:] for case in cases]
    assert (rows[1].path, rows[2].host) == ("/Gl%C3%BCck", "xn--glckspin-75a.test")


def test_rule_matching_with_edge_case_rows(spark):
    long_host = "a." * 20_000 + "b" * 20_000 + ".net"
    cases = [
        (
            "http://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "h://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://b.net/es/", "example.com", "", None, "allow"),
        ("http://Ü.net:80/es/", "Ü.net:80", "/es/", None, "allow"),
        ("://net/fr/\n1", "net", "/fr/\n1", "net/fr/", "block"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        *[(url, "", "", None, "allow") for url in (None, None, "", "example.com/en/")],
    ]
    df = pages(spark, [case[0] for case in cases])
    df = with_clashing_columns(df.withColumn("page_id", lit(None).cast("long")))
    classified_df = classify_urls(df, jobs.URL_RULES, train_url_model(df, LEXICON))
    assert_rows_equal(
        classified_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )


def test_block_rule_wins_ties_and_empty_tables_are_supported(spark):
    model = train_url_model(pages(spark, []), learn_lexicon(pages(spark, []), "url"))
    rules = [Rule("allow", "a.test"), Rule("block", "A.test")]
    assert (
        classify_urls(pages(spark, ["x://a.test"]), rules, model).first().verdict
        == "block"
    )
    assert classify_urls(pages(spark, []), rules, model).collect() == []
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(pages(spark, []), [Rule("deny", "a.test")], model)


def test_job_applies_rules_and_blocks_adult_hosts(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = jobs.url_verdicts(spark, data_dir).collect()
    rule_results = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert_rows_equal(rule_results, run_spec_sql(data_dir, "ruled_urls"))
    verdicts = {("adult" in row.host, row.verdict) for row in rows if not row.rule}
    assert verdicts == {(True, "block"), (False, "allow")}
