import hashlib
import re
import time

from tests.llm.rows import DOCUMENTS, as_tables, documents
from tripkit.llm import jobs

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        each = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in each) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain(docs):
    out = []
    for doc_id, text in docs:
        spans = {k: [m.span() for m in re.finditer(p, text or "") if passes(k, m[0])] for k, p in PLAIN.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, s in spans.items() for a, b in s)
        out.append((doc_id or -1, *map(len, spans.values()), hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(out)


def rows_of(rows):
    return sorted((r.doc_id or -1, r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in rows)


# Made-up personal data, well and badly formed; none of it belongs to anyone.
ODD = [
    "a@b.c.d%x@e.f g@h i@j..k @l.m n@o.p@q.r \U0001f600 s@t.uv",
    "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3 0255.010.0.1 256.1.1.1 12345678901234567890.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 5500005555555559 0000000000000 1 2 3",
    "+1 (555) 010-9999. +49 30 5550199 +1 2 +123456789012345678 ++12 (3) 4567-890- x",
    "9" * 30_000 + "." * 50 + "a" * 30_000 + "@",
    "+1" + " " * 20_000 + "2",
    "x1@y2.example.com," * 400,
]


def test_base_spans_of_odd_texts(spark, tmp_path):
    df = documents(spark, DOCUMENTS + [(50 + i, t, "en", "a") for i, t in enumerate(ODD)])
    rows = jobs.personal_data(spark, as_tables(df, tmp_path / "a")).collect()
    assert rows_of(rows) == plain(df.select("doc_id", "text").collect())
    assert jobs.personal_data(spark, as_tables(df.limit(0), tmp_path / "b")).count() == 0


def test_work_grows_with_the_number_of_identifiers(spark, tmp_path):
    # Made-up tables of numbers, addresses and cards: 200,000 identifiers in one text.
    rows = [(1, " ".join(map(str, range(200_000))), "en", "a"), (2, "card 4111-1111-1111-1111 x1@y2.org 1.2.3.4\n" * 50_000, "en", "a")]
    df = documents(spark, rows)
    folder = as_tables(df, tmp_path)
    began = time.monotonic()
    found = jobs.personal_data(spark, folder).collect()
    assert time.monotonic() - began < 60
    assert rows_of(found) == plain(df.select("doc_id", "text").collect())


def test_base_spans_of_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert rows_of(jobs.personal_data(spark, sf001).collect()) == plain(docs)


def test_contexts_find_what_the_rules_reject(spark, tmp_path):
    # Made-up notes: card numbers after "card", one with a wrong check digit.
    good = ["4111111111111111", "5500005555555559", "4012888888881881", "378282246310005", "6011111111111117"]
    texts = [f"paid by card {n} today" for n in good] + ["paid by card 4111111111111112 today", "order 4111111111111112 sent"]
    df = documents(spark, [(i, t, "en", "a") for i, t in enumerate(texts)])
    spans = {r.doc_id: r.spans for r in jobs.personal_data(spark, as_tables(df, tmp_path)).collect()}
    assert spans[0] == "card:13:29" and spans[5] == "card:13:29" and spans[6] == ""
