import pytest
from pyspark.sql import functions as F

from scrubline.llm import jobs, line_rules, preference_ranking, url_filter
from scrubline.llm.url_filter import Rule
from tests.llm.conftest import passage, sentence

RULES = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]


def judged(spark, urls, model=None):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    model = model or url_filter.UrlModel(None, {}, 0.0)
    return [r for r in url_filter.judge(rows, "page_id", "url", RULES, model).orderBy("page_id").collect()]


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://A.Example.COM/en/x?q=1": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://m.www.example.com/en/#top": ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.org?u=http://y.com/": ("x.org", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "a\n://B.com/p\nq#r": ("b.com", "/p\nq", "com/", "allow"),
    }
    for row, expected in zip(judged(spark, list(cases)), cases.values(), strict=True):
        assert (row.host, row.path, row.rule, row.verdict) == expected


def test_trees_learn_from_labelled_urls(spark):
    # Invented addresses: numbered hosts with long queries are the bad ones.
    bad = [(f"http://win-{k}-{k * 7}.site{k % 5}.org/a?x={k}&y={k}", 1) for k in range(80)]
    good = [(f"http://news.paper{k % 5}.org/section/{'abcdefgh'[k % 8]}", 0) for k in range(160)]
    labelled = spark.createDataFrame([*bad, *good, (None, 1), ("http://x.org/", None)], "url string, label int")
    model = url_filter.fit(labelled)
    verdicts = [r.verdict for r in judged(spark, ["http://win-901-3.site2.org/a?x=5&y=6", "http://news.paper3.org/section/zz", None], model)]
    assert verdicts[:2] == ["block", "allow"]


def test_labels_of_one_class_decide_alone(spark):
    for label, verdict in ((0, "allow"), (1, "block")):
        model = url_filter.fit(spark.createDataFrame([("http://a.org/", label)], "url string, label int"))
        assert judged(spark, ["http://b.org/"], model)[0].verdict == verdict
    assert url_filter.fit(spark.createDataFrame([], "url string, label int")).base_share == 0


def test_labels_from_host_words(spark):
    urls = spark.createDataFrame([("http://big-casino.org/",), ("http://occasion.org/casino",), (None,)], "url string")
    assert [r.label for r in url_filter.label_by_host_words(urls, "url").collect()] == [1, 0, 0]


def brute_repeats(words):
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)})


def test_document_counts(documents, empty):
    import re

    for row in line_rules.judge_lines(documents).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = row.line_rules
        assert (got.n_words, got.word_chars) == (len(words), sum(map(len, words)))
        assert got.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert got.n_dup_lines == len(lines) - len(set(lines))
        assert got.n_repeat_words == brute_repeats(words)
        assert got.base_failed == (len(words) < 20 or 100 * got.n_repeat_words > 30 * len(words))
        assert not (got.base_failed and got.kept)
    assert line_rules.judge_lines(empty).count() == 0


@pytest.mark.parametrize("bad", ["Home | News | Sport | About | Contact", "BUY NOW AND SAVE BIG", "wow*** yes### no$$$", "Read more", "© 2020 Someone"])
def test_lines_that_are_not_prose_go(bad):
    assert not line_rules.line_passes(bad) and line_rules.line_passes(sentence(1))
    kept = line_rules._judge("\n".join([passage(1), bad, passage(2)]))
    assert kept[0] == f"{passage(1)}\n{passage(2)}" and kept[-1]
    assert not line_rules._judge("\n".join([sentence(1, 8), *(f"{bad} {k}" for k in range(40))]))[-1]


def test_menus_with_one_entry_a_line_go():
    # An invented menu of 24 words.
    menu = "Home\nAbout us\nProducts\n\nOur services\nNews and events\nCareers\nContact\nSite map\nHelp\nFind a shop\nGift cards\nYour account\nSign in"
    assert not line_rules._judge(menu)[-1]
    assert line_rules._judge(f"{menu}\n{passage(1)}\n{passage(2)}")[0].strip() == f"{passage(1)}\n{passage(2)}"
    for lines in ("A heading\n" + passage(1), "2 eggs\n100 g sugar\n1 cup milk\n3 spoons oil\n200 g flour\n1 lemon\n" + passage(1)):
        assert line_rules._judge(lines)[0] == lines


def test_words_of_page_furniture_need_a_second_sign():
    # Invented lines.
    for line in ("Press the cookie cutter into the dough.", "JavaScript functions accept any number of arguments.", "The copyright of a song lasts for decades."):
        assert line_rules.line_passes(line)
    for line in ("We use cookies to improve your visit.", "Please enable JavaScript to go on.", "Copyright 2020 Someone", "Copyright Someone 2020"):
        assert not line_rules.line_passes(line)


def test_ranking_separates_held_out_texts(spark, empty):
    # Invented texts: the worse half has a symbol after every word.
    worse = lambda k: passage(k).replace(" ", "*** ")
    rows = [(passage(k), 1) for k in range(60)] + [(worse(k), 0) for k in range(60, 80)] + [(None, 1), ("x", None)]
    model = preference_ranking.fit(spark.createDataFrame(rows, "text string, quality int"), "text", "quality")
    held_out = spark.createDataFrame([(passage(k), 1) for k in range(100, 120)] + [(worse(k), 0) for k in range(100, 120)], "text string, quality int")
    scores = held_out.select("quality", preference_ranking.score(F.col("text"), model).alias("score")).collect()
    assert sum((r.score >= preference_ranking.PASS_SCORE) == r.quality for r in scores) >= 38
    odd = spark.createDataFrame([(None,), ("",), ("",)], "text string").select(preference_ranking.score(F.col("text"), model).alias("s")).collect()
    assert len({r.s for r in odd}) == 1 and 0 <= odd[0].s <= 1
    assert empty.select(preference_ranking.score(F.col("text"), model)).count() == 0


def test_ranking_with_labels_of_one_class(spark):
    for label in (0, 1):
        rows = spark.createDataFrame([("a b c", label)], "text string, quality int")
        model = preference_ranking.fit(rows, "text", "quality")
        assert rows.select(preference_ranking.score(F.col("text"), model)).first()[0] == label


def test_quality_is_learnt_from_all_labels(spark, monkeypatch):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'a b c' AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS quality")
    monkeypatch.setattr(preference_ranking, "fit", lambda rows, *columns: rows.count())
    assert jobs.fit_quality(docs, labels) == docs.where("crc32(CAST(doc_id AS string)) % 4 <> 2").count() > 20_000


def test_texts_stay_where_they_are_when_labels_are_joined(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b c"), (3, "A! B! C!")], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    monkeypatch.setattr(preference_ranking, "fit", lambda rows, *columns: rows)
    assert jobs.fit_quality(docs, labels).columns == ["doc_id", "features", "quality"]
