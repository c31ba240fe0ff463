"""Languages of web pages whose addresses are malformed or missing."""

from basketry.llm import jobs


def test_every_address_gives_a_row(spark, scratch):
    # Made-up pages.
    rows = [(1, "https://a.example.de/x", "<html lang='de'><p>der die das und</p></html>"), (2, "http://bad host/%zz?[", "<p>text</p>"), (3, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: r for r in jobs.page_languages(spark, scratch).collect()}
    assert found.keys() == {1, 2, 3} and found[1].host == "a.example.de" and found[2].host is None
