import hashlib
import re
from collections import Counter

from trailmetrics.llm import document_fingerprints, quality_rules

from .conftest import ODD_ROWS, table, varied

WORD = re.compile("[^ \t-\r]+")


def word_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_report_equals_brute_force(spark, odd_docs):
    phrase = "one two three four five six seven eight nine "
    extra = [(20, phrase * 2), (21, phrase + "x " + phrase + "y " + phrase), (22, "a\nb\na\n\n\n"), (23, "a " * 9), (24, "$5 | <b> #x")]
    docs = odd_docs.unionByName(table(spark, extra))
    got = Counter(tuple(r)[:6] for r in quality_rules.quality_report(docs).collect())
    assert got == Counter((r[0], *word_statistics(r[1])) for r in ODD_ROWS + extra)


def test_rules_keep_prose_and_reject_junk(spark):
    junk = ["", None, "BUY!! NOW!! " * 30, "so so so so so so " * 20, "a% b$ c# d& " * 30, "\n".join(["same line"] * 40)]
    docs = table(spark, [(i, varied(i)) for i in range(5)] + [(100 + i, text) for i, text in enumerate(junk)])
    kept = quality_rules.keep_good_documents(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert kept.columns == docs.columns


def test_scripts_without_spaces_are_kept(spark):
    chinese = "磨坊位于河边道路向北转弯的地方每年秋天农民都会用马车运来粮食因为它的旧水轮仍然比他们能买到的任何发动机转得更快"
    thai = "โรงสีตั้งอยู่ริมแม่น้ำตรงที่ถนนเลี้ยวไปทางเหนือและทุกฤดูใบไม้ร่วงชาวนาจะนำข้าวมาด้วยเกวียน"
    texts = ["。".join([chinese] * 2), thai, chinese * 3 + "增长了5%，" * 7 + chinese[20:], "x" * 400, "word" * 20 + " " + "y" * 90]
    kept = quality_rules.keep_good_documents(table(spark, list(enumerate(texts))))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_quality_of_an_empty_table(no_docs):
    assert quality_rules.quality_report(no_docs).count() == 0
    assert quality_rules.keep_good_documents(no_docs).count() == 0


def test_fingerprints_follow_edits(spark):
    texts = {i: varied(i, 120) for i in range(40)}
    rows = {r.doc_id: r for r in document_fingerprints.fingerprint_report(table(spark, [*texts.items(), (40, texts[3])])).collect()}
    texts[40] = texts[3]
    for i, text in texts.items():
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + texts[(i + 1) % 41][:quarter]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[3].fingerprint == rows[40].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows.values())
    assert sum(r.near_edited > r.near_next for r in rows.values()) >= 35


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    rows = document_fingerprints.fingerprint_report(odd_docs).collect()
    assert Counter((r.doc_id, r.n_chars) for r in rows) == Counter((r[0], len(r[1] or "")) for r in ODD_ROWS)
    assert document_fingerprints.fingerprint_report(no_docs).count() == 0
