"""Gap texts, phrases and packed sequences against plain versions, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_operators import SCHEMA, made_up_texts
from tillroll.llm import collocations, jobs, middle, packing

ODD = [
    "one <S> sentinel", "  lead and trail \n", " ", "ä é\tü <", "P> x <P", "a.b, a b; a b! A  b\ta b? a b", None,
    "a<|endoftext|> b<|ENDOFTEXT|> don't,'s 12é3 4½ ΑΣ İx 日本語🙂!!'ll á,́b </w>a <| I'LL",
]


def rows() -> list[tuple]:
    return made_up_texts() + [(100 + i, value, None, None, None, None) for i, value in enumerate(ODD)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame(rows(), SCHEMA).withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.concat(F.lit("l"), F.col("doc_id") % 2)))
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def by_rule(doc_id, value: str) -> tuple:
    """Units, form, lengths and arranged text, straight from the definition."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", value)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not value or any(mark in value for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, value
    before, gap, after = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(before), len(gap), f"<S>{after}<P>{before}<M>{gap}"
    return len(units), "psm", len(before), len(gap), f"<P>{before}<S>{after}<M>{gap}"


def test_gap_texts_follow_their_rule_and_can_be_restored(spark, tables):
    want = []
    for doc_id, value, *_ in rows():
        *parts, out = by_rule(doc_id, value or "")
        want.append((doc_id, *parts, *(hashlib.sha256(x.encode()).hexdigest() for x in (out, value or ""))))
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, jobs.gap_texts(spark, tables).collect()), key=repr) == sorted(want, key=repr)


def test_every_text_can_have_a_gap(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumn("units", F.lit("lost"))
    moved = middle.fill_in_middle(docs, percent=100, suffix_first=0)
    assert moved.where("form = 'plain'").count() == 5 and moved.where("form = 'spm'").count() == 0
    back = middle.restore_order(moved)
    want = [(r[0], r[1] or "", r[2]) for r in rows()]
    assert sorted(map(tuple, back.select("doc_id", "text", "source").collect()), key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("cuts", [(0, 0), (0, 9), (3, 3), (2, 7), (9, 9)])
@pytest.mark.parametrize("form", ["psm", "spm"])
def test_blocks_swap_back(cuts, form):
    value = b"S>< P M< "
    assert middle.restore(bytes(middle.arrange(value, *cuts, form)), form) == value


def test_packed_sequences_hold_every_token_once(spark, tables):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = jobs.packed_sequences(spark, tables).collect()
    want = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2])) for r in rows())
    known = {}
    for (doc_id, ids), n in want.items():
        known.setdefault((doc_id, len(ids)), []).append(np.array(ids, np.uint32))
    for p in pieces:
        sums = {zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for ids in known[p.doc_id, p.doc_tokens]}
        assert p.ids_crc32 in sums and p.offset + p.length <= 4096
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    total = sum(len(ids) * n for (_, ids), n in want.items())
    assert sum(filled.values()) == total and len(filled) == -(-total // 4096)
    assert sum(p.start == 0 for p in pieces) == len(rows())


def test_sequences_join_their_pieces(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, "some words here " * i) for i in range(12)], "doc_id long, text string").repartition(3)
    pieces = packing.pack(docs, file, length=16, end=7)
    joined = packing.sequences(pieces).orderBy("sequence_id").collect()
    tokens = np.frombuffer(b"".join(bytes(r.ids) for r in joined), np.uint32)
    assert [len(r.ids) for r in joined[:-1]] == [64] * (len(joined) - 1) and len(tokens) == 3 * 66 + 12
    texts = sorted(len(x) for x in np.split(tokens, np.flatnonzero(tokens == 7) + 1))
    assert texts == [0] + [3 * i + 1 for i in range(12)]


def phrases_by_rule(least: int, longest: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for doc_id, value, *_ in rows():
        lang = f"l{doc_id % 2}" if doc_id is not None and doc_id % 5 else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), value or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in often.items():
            inside = (b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * b >= 50 * a for b in inside):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("least, longest, top", [(10, 3, 2000), (2, 4, 30)])
def test_phrases_follow_their_rule(spark, tables, least, longest, top):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    want = phrases_by_rule(least, longest, top)
    assert want and sorted(map(tuple, collocations.collocations(docs, longest, least, top=top).collect())) == want


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3 * 10**11 + 7, 3 * 10**11 + 8, 3 * 10**11 + 9
    exact = "(cast(1000000 as decimal(7, 0)) * cast({0} as decimal(19, 0)) * cast({0} as decimal(19, 0))) div (cast({1} as decimal(19, 0)) * cast({2} as decimal(19, 0)))"
    got = spark.range(1).selectExpr(exact.format(a, left, right), exact.format(a, a, a), exact.format(a, a, a + 1)).first()
    assert tuple(got) == (1000000 * a * a // (left * right), 1000000, 999999)


def test_no_rows_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for job in (jobs.gap_texts, jobs.telling_phrases, jobs.packed_sequences):
        assert job(spark, str(tmp_path)).count() == 0
