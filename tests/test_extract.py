"""Card extraction from page markup, and placeholder rows for failed pages.

The pages below are made up for the test.
"""

from __future__ import annotations
from shelfwatch.operators.extract import extract_cards, failure_rows
from shelfwatch.schema import PAGE_CAPTURES_SCHEMA

PAGE = """
<article data-testid="ProductCardWrapper-101">
  <a href="/p/101"><img src="x.png"></a>
  <p aria-hidden="true">Cola Bottle (2 L), &euro;4.15</p>
  <span data-testid="ProductCardAQABrand"> Acme </span>
  <span data-testid="promotionBadge-1" title="2 for €6">Offer</span>
</article>
<div data-testid="ProductCardWrapper-102">
  <p>Ignored</p>
  <p aria-hidden="true">Cola <b>Zero</b> (500 ml), €2.00</p>
  <span data-testid="promotionBadge-2" title="">Save 50c</span>
</div>
<div data-testid="ProductCardWrapper-103"></div>
"""


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_CAPTURES_SCHEMA)


def test_extract_and_failures(spark):
    base = dict(retailer="r", market="IE", currency="EUR", run_id=1, query="cola",
                url="https://shop.example/search?q=cola", scraped_at="2026-06-01T08:00:00+00:00")
    rows = [
        dict(base, page_id=1, query_index=0, http_status=200, fetch_error=None, html=PAGE),
        dict(base, page_id=2, query_index=1, http_status=403, fetch_error=None, html="<html>denied</html>"),
        dict(base, page_id=3, query_index=2, http_status=None, fetch_error="Timeout", html=None),
        dict(base, page_id=4, query_index=3, http_status=200, fetch_error=None, html="<html>no cards</html>"),
    ]
    pages = _pages(spark, [tuple(r[f.name] for f in PAGE_CAPTURES_SCHEMA.fields) for r in rows])
    cards = extract_cards(pages).orderBy("page_id", "card_index").collect()
    assert [(c.page_id, c.card_index, c.sku) for c in cards] == [(1, 0, "101"), (1, 1, "102"), (1, 2, "103")]
    fails = {r.page_id: r for r in failure_rows(pages).collect()}
    assert set(fails) == {2, 3}
    assert fails[2].status == "HTTP_403" and fails[2].product_id == "query:cola"
    assert fails[3].status == "PARSE_ERROR:Timeout"
    assert (fails[2].brand, fails[2].pack_count, fails[2].is_flavoured, fails[2].base_price) == ("-", 1, False, None)


def test_pages_are_parsed_a_few_at_a_time():
    import pyarrow as pa

    from shelfwatch.operators.extract import PAGES_AT_ONCE, _cards_of_batches
    n = 2 * PAGES_AT_ONCE + 1
    columns = {"page_id": list(range(n)), "run_id": [1] * n, "query_index": [0] * n, "html": [PAGE] * n}
    columns |= {c: ["x"] * n for c in ("retailer", "market", "currency", "query", "url", "scraped_at")}
    parts = [set(part.column("page_id").to_pylist()) for part in _cards_of_batches(iter([pa.RecordBatch.from_pydict(columns)]))]
    assert max(map(len, parts)) <= PAGES_AT_ONCE and set().union(*parts) == set(range(n))


def test_long_markup_crosses_into_python_in_short_rows(spark):
    from shelfwatch.operators.extract import PIECE_CHARS, page_pieces
    page = PAGE + "\r\n<!-- \U0001f964é -->" * 20_000 + '<i data-testid="ProductCardWrapper-104"></i>'
    row = dict(retailer="r", run_id=1, query_index=0, http_status=200, html=page)
    pages = _pages(spark, [tuple((row | {"page_id": n}).get(f.name) for f in PAGE_CAPTURES_SCHEMA.fields) for n in range(30)])
    assert "regexp_extract_all" in extract_cards(pages)._jdf.queryExecution().toString()
    pieces = page_pieces(pages.where("page_id = 7")).orderBy("piece").collect()
    assert max(len(p.html) for p in pieces) <= PIECE_CHARS and "".join(p.html for p in pieces) == page
    cards = extract_cards(pages).groupBy("page_id").agg({"sku": "max", "card_index": "count"}).collect()
    assert sorted((c["page_id"], c["max(sku)"], c["count(card_index)"]) for c in cards) == [(n, "104", 4) for n in range(30)]


def test_pages_are_put_together_from_their_pieces():
    import pyarrow as pa

    from shelfwatch.operators.extract import PAGE_PASS_THROUGH, _whole_pages
    pieces = [(1, 0, "ab"), (1, 1, "c"), (1, 0, "ab"), (1, 1, "c"), (2, 0, "de")]  # a page that comes twice stays two pages
    rows = [dict.fromkeys(PAGE_PASS_THROUGH) | {"page_id": p, "piece": n, "html": text} for p, n, text in pieces]
    for cut in range(1, 5):  # a page may go on in the next batch
        parts = _whole_pages(iter([pa.RecordBatch.from_pylist(rows[:cut]), pa.RecordBatch.from_pylist(rows[cut:])]))
        assert [(r["page_id"], r["html"]) for part in parts for r in part.to_pylist()] == [(1, "abc"), (1, "abc"), (2, "de")]
