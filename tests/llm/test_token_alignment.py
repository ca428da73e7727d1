import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from trailmetrics.llm import token_alignment

from .conftest import ODD_ROWS, table, varied

TEXTS = [
    (1, varied(1)), (2, "Hello,  world!\n\n  It's 12,345.67 naïve café\t\ttabs \r\n and 中文字符 \U0001f642‍ emoji"), (3, None), (4, ""), (5, " "), (6, "\n"),
    (7, "a▁b is lost"), (8, "<|endoftext|> and <s> </s> <0x0A> are plain"), (9, "trailing  \n "), (10, "  two  blanks  "), (11, "nul \x00 byte \x1c\x1f end"),
    (12, "x\r\ny();\r\n 　wide　 space line"), (13, "word " * 300), (13, "word " * 300), (14, "don't we'll THEY'RE 'quoted' 's"), (None, "no id"),
    (15, "=" * 500 + "-" * 300), (16, "Ünïcödé ñandú " + "\U00020000" * 3),
]


def aligned(rows: list[tuple]) -> Counter:
    """Both tokenizers over whole texts, and all pairs of tokens compared."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(x): x for x in letters} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in letters)}
    links, out = Counter(), []
    for i, text in rows:
        groups, pairs, n = [], [], (0, 0)
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            parts = ([bytes(byte_of[c] for c in a.id_to_token(t)) for t in ids[0]],
                     [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode() for t in ids[1]])
            if all(b"".join(p) == (" " + text).encode() for p in parts):
                spans = [[(sum(map(len, p[:k])), sum(map(len, p[:k + 1])), t) for k, t in enumerate(side)] for p, side in zip(parts, ids)]
                pairs = [(s[2], t[2]) for s in spans[0] for t in spans[1] if s[0] < t[1] and t[0] < s[1]]
                both = sorted({s[1] for s in spans[0]} & {t[1] for t in spans[1]})
                for start, end in zip([0, *both], both):
                    groups.append("|".join(",".join(str(t[2]) for t in side if start < t[1] <= end) for side in spans))
                n = len(ids[0]), len(ids[1])
        links.update(pairs)
        out.append((i, n, groups, pairs))
    most: dict[int, int] = {}
    for (_, y), n in links.items():
        most[y] = max(most.get(y, 0), n)
    return Counter((i, *n, len(groups), len(pairs), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, n, groups, pairs in out)


def test_report_equals_brute_force(spark, odd_docs, no_docs, monkeypatch):
    assert Counter(tuple(r) for r in token_alignment.alignment_report(table(spark, TEXTS)).collect()) == aligned(TEXTS)
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", 0)
    short = [row[:2] for row in ODD_ROWS if len(row[1] or "") < 5_000]
    assert Counter(tuple(r) for r in token_alignment.alignment_report(table(spark, short)).collect()) == aligned(short)
    assert token_alignment.alignment_report(odd_docs).count() == len(ODD_ROWS)
    assert token_alignment.alignment_report(no_docs).count() == 0


def test_groups_and_links_of_texts(spark):
    row = token_alignment.align_documents(table(spark, [(1, "kitchenware")])).first()
    links = spark.createDataFrame([(x,) for x in row.links], "link bigint")
    pairs = [tuple(r.p) for r in links.select(token_alignment.pair_ids(links.link).alias("p")).collect()]
    a, b = ({int(t) for g in row.groups.split(";") for t in g.split("|")[side].split(",")} for side in (0, 1))
    assert ({p[0] for p in pairs}, {p[1] for p in pairs}) == (a, b)
    assert (len(pairs), row.n_groups) == (row.n_links, row.groups.count(";") + 1)


def test_ends_close_groups_where_both_lists_meet():
    draw = random.Random(1)
    for _ in range(300):
        size = draw.randint(1, 60)
        a, b = (sorted({*draw.sample(range(1, size + 1), draw.randint(0, size)), size}) for _ in range(2))
        if draw.random() < 0.3:
            b = a[:]
        used_a, used_b = token_alignment.align_ends(a, b)
        both = sorted(set(a) & set(b))
        assert [a[k - 1] for k in used_a] == [b[k - 1] for k in used_b] == both
