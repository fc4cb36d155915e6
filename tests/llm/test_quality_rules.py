import re
from collections import Counter

from tests.llm.rows import as_tables, documents
from tripkit.llm import jobs
from tripkit.llm.quality_rules import apply_rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def check(rows, docs):
    found = sorted(
        ((r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows)
    )
    want = []
    for doc_id, text in docs:
        c = plain_counts(text)
        want.append((doc_id or -1, *c, c[0] < 20 or 100 * c[4] > 30 * c[0]))
    assert found == sorted(want)
    assert not any(r.kept and r.base_failed for r in rows)


def test_counts_of_odd_documents(spark, tmp_path):
    df = documents(spark)
    check(jobs.quality_verdicts(spark, as_tables(df, tmp_path)).collect(), df.select("doc_id", "text").collect())


def test_counts_of_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    check(jobs.quality_verdicts(spark, sf0001).collect(), docs)


def test_lines_are_judged_one_by_one(spark):
    # Made-up page lines: two of prose, one for each rule.
    good = ["The council met on Monday to discuss the new bridge.", "It will open in May, the mayor said."]
    bad = ["WIN!! BIG!! PRIZES!! NOW!!", "Home | News | Sport | Weather", "Read more", "We use cookies. Read our privacy policy."]
    text = "\n".join([good[0], *bad[:2], good[1], *bad[2:]])
    rows = spark.createDataFrame([(text,), ("\n".join(good),), (None,), ("",)], "text string")
    first, whole, null, empty = (r.quality for r in apply_rules(rows).collect())
    assert first.clean_text == "\n".join(good) and first.n_lines == 6 and first.n_dropped == 4
    assert whole.clean_text == "\n".join(good) and whole.kept and whole.lost == 0
    assert null == empty and not null.kept and null.clean_text == "" and null.lost == 1


def test_lines_of_all_scripts_are_judged_alike(spark):
    good = [
        "市议会周一开会讨论新桥的建设计划，预计五月通车。", "你好！", "これは本当に良い考えですか？", "การประชุมจัดขึ้นเมื่อวันจันทร์ที่ผ่านมา",
        "هل افتتح الجسر الجديد في المدينة؟", "نعم، افتتح الجسر.", "नया पुल मई में खुलेगा।", "क्या पुल खुला है?", "Stop!", "市议会周一开会讨论新桥",
    ]
    bad = ["首页", "الرئيسية", "मुख्य पृष्ठ", "首页 | 新闻 | 体育 | 天气", "买！！买！！", "Alle Rechte vorbehalten. Siehe auch unten."]
    rows = spark.createDataFrame([("\n".join(x),) for x in (good, bad)], "text string")
    kept, gone = (r.quality for r in apply_rules(rows).collect())
    assert kept.clean_text.split("\n") == good and gone.clean_text == ""
    own = apply_rules(rows, boilerplate=["新桥"]).collect()[0].quality
    assert own.clean_text.split("\n") == good[1:-1]


def test_verdicts_follow_labelled_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg({"quality": "min"})
    rows = jobs.quality_verdicts(spark, folder).join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r["min(quality)"] == 1 and not r.base_failed]
    junk = [r.kept for r in rows if r["min(quality)"] == 0]
    assert sum(good) > 0.98 * len(good)
    assert sum(junk) < 0.2 * len(junk)


def test_empty_table(spark, tmp_path):
    assert jobs.quality_verdicts(spark, as_tables(documents(spark).limit(0), tmp_path)).count() == 0
