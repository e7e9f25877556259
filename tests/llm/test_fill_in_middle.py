"""Rearranged documents against a plain statement of the cuts, and the way back."""

from __future__ import annotations

import hashlib
import re

import pytest

from tempatlas.llm import fill_in_middle as fim

# Made up for the tests: odd texts, many of each so that all forms occur.
SHAPES = [None, "", " ", "word", "  two words \n", "a\tb\r\nc", "É漢 字🙂 <", "<P> inside", "x <M", "M> <S", "\n\n", "tail  ", "<S", "one " * 50, "\x1c not blank \x85 here"]


def expected(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(tokens), form, len(prefix), len(middle), output


@pytest.mark.parametrize("slice_bytes", [1, 100, 1 << 21])
def test_documents_are_cut_and_restored(spark, slice_bytes):
    texts = {i: SHAPES[i % len(SHAPES)] for i in range(40 * len(SHAPES))}
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in texts.items()], "doc_id long, text string, form string, n int").repartition(3)
    rows = fim.restore(fim.fill_in_middle(docs, slice_bytes=slice_bytes), slice_bytes).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id]) and r.text == (texts[r.doc_id] or "")


def test_empty_tables_missing_ids_and_long_texts(spark):
    docs = spark.createDataFrame([(None, "no id here"), (5, "long words é " * 300_000), (5, "again the same id")], "doc_id int, text string")
    rows = fim.restore(fim.fill_in_middle(docs)).collect()
    assert sorted(r.text for r in rows) == sorted(r.text for r in docs.collect())
    assert [r.form for r in rows if r.doc_id is None] == ["plain"]
    assert fim.restore(fim.fill_in_middle(docs.where("false"))).count() == 0
