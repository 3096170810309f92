"""Language, toxicity, quality and URL judgements on small tables made up for the tests."""

import random

import pytest

from tablelearn.llm.language import fit_languages, with_language
from tablelearn.llm.quality import at_most, judge_quality, text_measures
from tablelearn.llm.toxicity import fit_toxicity, with_toxicity
from tablelearn.llm.urls import judge_urls

DOCS = "doc_id long, text string, lang string, score string"
ODD = [(None, None, None, "x"), (900, "", "en", None), (900, "", "en", None), (901, "123 !!", None, None), (902, "a", "en", None)]


def sentences(words, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    english = sentences("the house and river with green light over there".split(), 60, 1)
    german = sentences("das haus und der fluss mit licht dort über grün".split(), 60, 2)
    rows = [(i, x, "en", None) for i, x in enumerate(english)] + [(100 + i, x, "de", None) for i, x in enumerate(german)]
    return spark.createDataFrame(rows + ODD, DOCS)


def test_language_of_held_out_texts_and_odd_rows(docs):
    model = fit_languages(docs.filter("doc_id % 2 = 0"))
    found = with_language(docs, model).collect()
    assert len(found) == 120 + len(ODD)
    for row in found:
        if row.doc_id is not None and row.doc_id < 900:
            assert row.lang_pred == row.lang and row.lang_score > 0.9
        elif row.doc_id != 902:
            assert (row.lang_pred, row.lang_score) == ("und", 0)


def test_language_without_examples(docs):
    assert {r.lang_pred for r in with_language(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, docs):
    marked = docs.filter("doc_id < 900").selectExpr(
        "doc_id", "if(doc_id % 3 = 0, concat(text, ' you rotten scoundrel ', text), text) as text", "doc_id % 3 = 0 as bad")
    labels = marked.selectExpr("doc_id", "cast(bad as int) as toxic").union(spark.sql("select null, 1"))
    model = fit_toxicity(marked.filter("doc_id % 2 = 0"), labels)
    for row in with_toxicity(marked.filter("doc_id % 2 = 1"), model).collect():
        assert (row.toxicity >= 0.5) == row.bad
    assert all(0 <= r.toxicity < 0.5 for r in with_toxicity(docs.filter("doc_id >= 900 or doc_id is null"), model).collect())


def test_toxicity_without_labels_flags_nothing(docs):
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "1 as toxic").limit(0))
    assert max(r.toxicity for r in with_toxicity(docs, model).collect()) < 0.01


def test_measures_by_hand():
    assert text_measures(None) == text_measures("") == (0, 0, 0, 0, 0)
    assert text_measures("a b c x a b c\n\n \n# é") == (9, 9, 1, 0, 6)
    assert text_measures("l m\nl m\nl m")[3] == 2
    assert text_measures("a a a a")[4] == 4


def test_binomial_bound():
    assert at_most(0, 10, 0.5) == pytest.approx(0.5 ** 10)
    assert at_most(1, 3, 0.2) == pytest.approx(0.8 ** 3 + 3 * 0.2 * 0.8 ** 2)
    assert at_most(5, 5, 0.2) == 1 and at_most(0, 0, 0.2) == 1


def test_certified_rule_rejects_symbols_but_few_good_documents(spark):
    good = [(i, " ".join(f"word{(i * 7 + k) % 9973}" for k in range(60))) for i in range(600)]
    bad = [(1000 + i, " ".join(f"w{i * k}###" for k in range(60))) for i in range(1, 51)]
    docs = spark.createDataFrame(good + bad + [(None, None), (5000, "")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id < 1000 as int) as quality")
    kept = {r.doc_id: r.kept for r in judge_quality(docs, labels).collect()}
    assert all(kept[i] for i, _ in good) and not any(kept[i] for i, _ in bad) and not kept[None] and not kept[5000]
    unsure = judge_quality(docs, labels.limit(0)).filter("kept").count()
    assert unsure == 650


def test_url_rules_and_model(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["http://A.Example.NET/en/1?x", "http://a.example.net/de/1", "http://notnet/en/", None, "no scheme", "http://b.net"]
    urls += [f"https://news{i % 5}.site.org/story/{i}" for i in range(200)] + [f"https://casino-win.site.org/play/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [(found[i].host, found[i].path, found[i].rule, found[i].verdict) for i in range(6)] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("a.example.net", "/de/1", "net/", "block"),
        ("notnet", "/en/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("b.net", "", None, "allow")]
    assert {found[i].verdict for i in range(6, 206)} == {"allow"} and {found[i].verdict for i in range(206, 266)} == {"block"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_unwanted_hosts_without_a_seed_word(spark):
    # Hosts made up for the test; each unwanted one is busier than all wanted ones together.
    unwanted = ["ads-track.site.org", "cheap-pills.site.org", "pokrr-pillz.site.org", "trackerz.site.org"]
    wanted = ["soundtrack.site.org", "downloads.site.org", "bundestag.site.org", "news.site.org/ads-and-pills"]
    urls = [f"http://{x}/{i}" for x in unwanted for i in range(50)] + [f"http://{x}/1" for x in wanted]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {(r.host, r.verdict) for r in judge_urls(pages, {}).collect()}
    assert found == {(x, "block") for x in unwanted} | {(x.split("/")[0], "allow") for x in wanted}


def test_sites_that_share_no_name_with_the_examples(spark):
    # Made up for the test.
    unwanted = """casinos777.biz slotmania.biz freevicodin.biz hotgirls4u.biz luckyjackpots.tv sexyvideos.tv cheap-xanax-store.biz nudecams.tv
        buy-steroids-now.biz wincashfast.biz adultporn.tv viagra4less.biz""".split()
    fine = """alphabets.org city.gov/adult-learning/list museum.org/olympiad-xxxi track-and-field.org betony-herbs.org casings-and-pipes.com
        pillars-of-rome.net adsorption-lab.edu pokémon-cards.com spandrel.org winchester.gov.uk slovenia-hiking.eu wessex-history.org
        cracking-cakes.com/oven torrential-rain.info xylophones.org""".split()
    urls = spark.createDataFrame([(i, f"https://{x}/1") for i, x in enumerate(unwanted + fine)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(urls, {}).collect()}
    allowed = [x for i, x in enumerate(unwanted) if found[i] == "allow"]
    blocked = [x for i, x in enumerate(fine, len(unwanted)) if found[i] == "block"]
    assert len(allowed) <= 3 and not blocked, (allowed, blocked)
