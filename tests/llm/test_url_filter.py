"""Where terms count in an address."""

from stackwise.llm.url_filter import judge_urls


def test_terms_count_everywhere_in_an_address(spark):
    urls = ["Casino.example/x", "http://a.example/?q=casino", "http://a.example/#XXX", "a.example/free", "a.example/free?win"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), []).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == ["block", "block", "block", "allow", "block"]
