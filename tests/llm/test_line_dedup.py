from collections import Counter, defaultdict

from tests.llm.rows import DOCUMENTS, as_tables, documents
from tripkit.llm import jobs


def plain(docs, ratio=0.03, least=3):
    blank = " \t\n\x0b\f\r"
    pages, with_line = Counter(), defaultdict(Counter)
    for _, source, text in docs:
        pages[source] += 1
        with_line[source].update({x.strip(" ") for x in (text or "").split("\n") if x.strip(blank)})
    out = []
    for doc_id, source, text in docs:
        common = {x for x, n in with_line[source].items() if n >= least and n > ratio * pages[source]}
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip(" ") not in common]
        out.append((doc_id or -1, str(source), "\n".join(kept), len([x for x in lines if x.strip(blank)]), len(lines) - len(kept)))
    return sorted(out)


def rows_of(df):
    return sorted((r.doc_id or -1, str(r.source), r.clean_text, r.n_lines, r.n_dropped) for r in df.collect())


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "source", "text").collect()
    want = plain(docs)
    assert any(r[4] for r in want)
    assert rows_of(jobs.site_line_dedup(spark, sf001)) == want


def test_odd_documents(spark, tmp_path):
    # Made-up pages of two sites, one unnamed, with a footer each, next to the odd rows.
    pages = [(100 + i, f"Page {i} says so.\n  Footer of the site ", "en", None if i % 2 else "b") for i in range(20)]
    df = documents(spark, DOCUMENTS + pages)
    want = plain(df.select("doc_id", "source", "text").collect())
    assert sum(r[4] for r in want) == 20
    assert rows_of(jobs.site_line_dedup(spark, as_tables(df, tmp_path))) == want


def test_section_footer_goes_on_every_site_and_written_lines_stay(spark, tmp_path):
    # Made-up sites of 200 pages: a section's footer on 7 to 13 % of them, a stock phrase on 2 %.
    footer, phrase = "All rights reserved by the section.", "To be continued."
    pages = []
    for site, with_footer in enumerate((14, 17, 20, 23, 26)):
        for i in range(200):
            extra = footer if i < with_footer else phrase if i >= 196 else f"The end of page {i}."
            pages.append((1000 * site + i, f"Page {i} of site {site}.\n{extra}", "en", f"site {site}"))
    found = jobs.site_line_dedup(spark, as_tables(documents(spark, pages), tmp_path)).collect()
    assert not any(footer in r.clean_text for r in found)
    assert sum(r.n_dropped for r in found) == 14 + 17 + 20 + 23 + 26


def test_small_sites_lose_their_footer_but_no_page_stored_twice(spark, tmp_path):
    # Made-up sites: three and four pages with a footer each, and one page stored twice.
    pages = [(10 * n + i, f"Page {i} of {n}.\nFooter of the site.", "en", f"site {n}") for n in (3, 4) for i in range(n)]
    twice = [(100 + i, "The only page.\nIts second line.", "en", "site 2") for i in range(2)]
    found = jobs.site_line_dedup(spark, as_tables(documents(spark, pages + twice), tmp_path)).collect()
    assert {(r.source, r.n_lines, r.n_dropped) for r in found} == {("site 2", 2, 0), ("site 3", 2, 1), ("site 4", 2, 1)}


def test_empty_table(spark, tmp_path):
    assert jobs.site_line_dedup(spark, as_tables(documents(spark).limit(0), tmp_path)).count() == 0
