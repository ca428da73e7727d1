import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trailmetrics.llm import html_text, language_id, language_model, personal_data

from .conftest import ODD_ROWS, table, varied

FIXED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fixed_spans(text: str) -> list[tuple]:
    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
    return [(kind, *m.span()) for kind, pattern in FIXED.items() for m in re.finditer(pattern, text) if valid(kind, m.group())]


# Addresses, numbers and credentials in these tests are made up.
@pytest.mark.parametrize("text", [
    "a@b@c.d.e x@y.z@q.r 1.2.3.4.5 300.1.1.1.1.2 +1+22 333 4444 55", "4111-1111 1111 1111 a..@b.c %@-.- 0001.2.3.4 @a.b @@",
    "x" * 300 + "@a.b" + "1" * 40 + " 4111111111111111  1", "mail a.b@c-d.org, call +49 (30) 555-0199.", "",
])
def test_fixed_formats_equal_their_patterns(text):
    assert [tuple(s) for s in personal_data.fixed_spans(text)] == fixed_spans(text)


def test_learned_spans_and_redaction(spark, odd_docs, no_docs):
    rows = []
    for i in range(120):
        secret = f"password={(i * 7919 % 16**6):06x}a{(i * 104729 % 16**8):08x}3" if i % 2 else f"order 2024-{i % 12 + 1:02}-1{i % 9} {i}.5.{i % 7}.1234567"
        rows.append((i, f"{varied(i, 20)} {secret} and more, mail u{i}@example.org"))
    report = {r.doc_id: r for r in personal_data.personal_data_report(table(spark, rows)).collect()}
    assert all(r.n_email == 1 for r in report.values())
    assert sum("secret:" in report[i].spans for i in range(1, 120, 2)) >= 55
    clean = personal_data.redact_documents(table(spark, rows)).collect()
    assert all("@example.org" not in r.text and "[EMAIL]" in r.text for r in clean)
    odd = personal_data.personal_data_report(odd_docs).collect()
    assert Counter(r.doc_id for r in odd) == Counter(r[0] for r in ODD_ROWS) and all(r.spans == "" for r in odd if r.doc_id in (1, 2))
    assert personal_data.personal_data_report(no_docs).count() == personal_data.redact_documents(no_docs).count() == 0


# These credentials are made up.
@pytest.mark.parametrize("before, secret, after", [
    ("token=", "aB3/" * 100 + "==", " end"), ("see ", "AbCdEfGh" * 8 + "7" + "xYzW" * 60, ", end"), ("1 and " + "word " * 29, "kEyPart-" * 6 + "9", ""),
    ("password=", "correct-horse", " end"), ("?password=", "Tr0ub&dor!3", "&user=me"), ("secret: '", "onlyletters", "'"),
])
def test_credentials_are_proposed_whole(before, secret, after):
    text = before + secret + after
    span = ("secret", len(before), len(before) + len(secret))
    assert span in personal_data.proposals(text)
    if "=" in before or "'" in before:
        assert personal_data.redact(text, sum(personal_data.find_spans(text, None), [])) == f"{before}[SECRET]{after}"


def test_national_numbers_are_found_where_common(spark):
    kinds = ("phone 0{:03} {:03}{:04}", "SSN {:03}-{:02}-{:04}", "account no. {:03}{:03}{:04}", "ring ({:03}) {:03}-{:04} 12 times", "order 2024-01-12 {:03}{:03}{:04}")
    numbers = [kinds[i % 5].format(200 + i, 21 + i % 70 if i % 5 == 1 else 300 + i, 1000 + 7 * i) for i in range(200)]
    report = personal_data.personal_data_report(table(spark, [(i, f"{varied(i, 9)} x, {number}.") for i, number in enumerate(numbers)]))
    found = {r.doc_id: r.spans for r in report.collect()}
    assert all(found[i].count("number:") == (i % 5 < 4) for i in range(200))


def test_a_key_around_a_card_number_is_replaced_whole():
    text = "token=" + "ab" * 20 + "4111111111111111" + "cd" * 20
    assert personal_data.redact(text, sum(personal_data.find_spans(text, None), [])) == "token=[SECRET]"


def test_language_on_held_out_texts(spark, odd_docs, no_docs):
    sounds = {"xa": ["ta", "ko", "mi"], "yb": ["schu", "bre", "gel"], "zc": ["éli", "ou", "van"]}
    rows = [(i, " ".join("".join(sounds[lang][(i + k + j * k) % 3] for j in range(2 + k % 3)) for k in range(12)), lang)
            for i in range(90) for lang in [list(sounds)[i % 3]]]
    docs = table(spark, [*rows, (100, "123 !?", "xa"), (101, None, "xa")])
    got = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") % 5 != 0).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows if i % 5 == 0) >= 17
    assert (got[100].lang_pred, got[100].score, got[101].lang_pred) == ("und", 0.0, "und")
    odd = language_id.identify_languages(odd_docs, F.lit(True)).collect()
    assert Counter(r.doc_id for r in odd) == Counter(r[0] for r in ODD_ROWS) and all(0 <= r.score <= 1 for r in odd)
    assert language_id.identify_languages(no_docs, F.lit(True)).count() == 0


def test_base_score_and_gain_on_held_out_texts(spark, odd_docs, no_docs):
    rows = [(i, varied(i % 40, 60) + (" NEW" if i % 7 == 2 else "")) for i in range(200)]
    got = {r.doc_id: r for r in language_model.score_texts(table(spark, rows), F.col("doc_id") % 7 == 2).collect()}
    tokens = {i: [*text.lower().split(), None] for i, text in rows}
    counts = Counter(t for i, ts in tokens.items() if i % 7 != 2 for t in ts)
    total = sum(counts.values())
    for i, ts in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ts), sum(counts[t] > 0 for t in ts), total)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].base_score < got[i].score <= 0
    odd = language_model.score_texts(odd_docs, F.lit(False)).collect()
    assert Counter(r.doc_id for r in odd) == Counter(r[0] for r in ODD_ROWS)
    assert language_model.score_texts(odd_docs, F.lit(True)).where("score <> base_score").count() == 0
    assert language_model.score_texts(no_docs, F.lit(False)).count() == 0


def test_score_equals_the_formula(spark):
    rows = [(i, varied(i, 40)) for i in range(40)]
    got = {r.doc_id: r.score for r in language_model.score_texts(table(spark, rows), F.col("doc_id") % 5 == 2).collect()}
    texts = {i: [None, *text.lower().split(), None] for i, text in rows}
    pairs = Counter(p for i, ts in texts.items() if i % 5 != 2 for p in zip(ts, ts[1:]))
    assert min(pairs.values()) == 1
    n = Counter(pairs.values())
    y = n[1] / (n[1] + 2 * n[2])
    discount = [0, *(min(max(k - (k + 1) * y * n[k + 1] / max(1, n[k]), 0.1 * k), 0.9 * k) for k in (1, 2, 3))]
    before, total, left_over = Counter(w for _, w in pairs), Counter(), Counter()
    for (first, _), count in pairs.items():
        total[first] += count
        left_over[first] += discount[min(count, 3)]
    kinds = Counter(before.values())
    rest = min(max(kinds[1] / (kinds[1] + 2 * kinds[2]), 0.1), 0.9)

    def chance(first: str | None, word: str | None) -> float:
        lower = (max(before[word] - rest, 0) + rest * len(before) / (len(before) + 1)) / len(pairs)
        count = pairs[first, word]
        return (count - discount[min(count, 3)] + left_over[first] * lower) / total[first] if total[first] else lower

    for i, ts in texts.items():
        assert got[i] == pytest.approx(sum(math.log10(chance(*p)) for p in zip(ts, ts[1:])))


def test_site_template_is_removed(spark):
    def page(i: int) -> str:
        return (f"<html><body class='has-sidebar'><nav><ul><li>Menu</ul></nav><div><p>Call our hotline today.</p></div><div><h1>T{i} &amp; more</h1>"
                f"<p>{varied(i, 12)} <b>bold<p>second\n  line {i}<script>var a='</p>'</script></div><div class=comments>reader {i}</div><footer>f</footer>")
    pages = [(i, f"https://Site.example/{i}", page(i)) for i in range(20)] + [(50, None, None), (51, "https://one.example/", page(1)), (52, "x", "")]
    rows = {r.page_id: r for r in html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(20):
        assert rows[i].text == f"T{i} & more\n{varied(i, 12)} bold\nsecond line {i}"
        assert rows[i].n_chars == len(rows[i].text)
    assert rows[51].text.startswith("Call our hotline today.\nT1")
    assert (rows[50].text, rows[52].text) == ("", "")


def test_template_of_one_section_is_removed(spark):
    def page(i: int) -> str:
        notice = "<div><p>Free delivery today.</p></div>" if i % 5 < 2 else ""
        return f"<html><body>{notice}<div><h1>T{i}</h1><p>{varied(i, 12)}</p></div>"
    pages = [(i, f"https://site.example/{'shop' if i % 5 < 2 else 'news'}/{i}", page(i)) for i in range(50)]
    rows = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {i: f"T{i}\n{varied(i, 12)}" for i in range(50)}


def main_texts(spark, pages: list[tuple]) -> dict[int, str]:
    rows = html_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string, text long, host string, template int"))
    return {r.page_id: r.text for r in rows.collect()}


def test_sections_of_an_article_stay(spark):
    page = ("<body><div id='sidebar'>side</div><article><h1>T</h1><h2 id='related-work' class='search'>Related work</h2><p>One.</p>"
            "<section id='social-history' class='notice-of-death'><h2>Social history</h2><p>Two.</p></section>"
            "<div class='wide ad-box'>Buy</div><div class='related'><h3>More</h3>Other</div><p data-id='comments'>Three.</p></article>")
    assert main_texts(spark, [(1, "https://a.example/1", page, 0, "h", 0)]) == {1: "T\nRelated work\nOne.\nSocial history\nTwo.\nThree."}


def test_copied_articles_stay_and_recurring_parts_go(spark):
    def page(i: int, text: int) -> str:
        return f"<body><div><p>Sent from our office.</p></div><div>visit {i}</div><article><h2>Summary</h2><p>{varied(text, 30)}</p><p>All rights with us.</p></article>"
    copies = [(i, f"https://copy.example/{i}", page(7, 7), 0, "h", 0) for i in range(12)]
    nearly = [(100 + i, f"https://near.example/{i}", page(i, 7), 0, "h", 0) for i in range(12)]
    others = [(200 + i, f"https://news.example/{i}", page(i, i), 0, "h", 0) for i in range(12)]
    texts = main_texts(spark, copies + nearly + others)
    assert {texts[i] for i in [*range(12), *range(100, 112)]} == {f"Summary\n{varied(7, 30)}\nAll rights with us."}
    assert [texts[200 + i] for i in range(12)] == [f"Summary\n{varied(i, 30)}" for i in range(12)]


def test_odd_pages(spark):
    long = "<article>" + "<p>word &amp; word</p>" * 40_000
    texts = main_texts(spark, [(1, None, long, 0, "h", 0), (2, None, "<<<>>>&#x110000;</p></div>", None, None, None), (2, "", None, 1, "", 1)])
    assert texts[1] == "\n".join(["word & word"] * 40_000)
    assert main_texts(spark, []) == {}
