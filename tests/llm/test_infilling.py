"""Fill-in-the-middle texts against a plain version written with regular expressions and string slices."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from civicseries.llm import infilling


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = [int(sha(f"1:{'' if doc_id is None else doc_id}")[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), out


def test_outputs_match_the_plain_version_and_restore_the_text(spark):
    odd = [None, "", "a", "é1 Zz[`{@\n\r\n", "😀x" * 9, "an <S> inside", "ends with <P", "<", "<P<S<M", "word " * 60_000]
    rows = [(k, odd[k % len(odd)]) for k in range(200)] + [(3, odd[3]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("f", "n", "form", "output", "d")})
    made = infilling.infilled_documents(docs).withColumn("again", infilling.original("output", "form")).withColumn(
        "h", infilling.digests("output", "form")).collect()
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in made)
    assert got == Counter(plain_version(*r) for r in rows) and {r[2] for r in got} == {"plain", "psm", "spm"}
    texts = dict(rows)
    assert all(r.again == (texts[r.doc_id] or "") for r in made)
    assert all((r.h.output_sha256, r.h.restored_sha256) == (sha(r.output), sha(r.again)) for r in made)
    assert infilling.infilled_documents(docs.limit(0)).count() == 0


def test_report_columns(spark, sf001):
    rows = infilling.infilling_report(spark, sf001)
    assert rows.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("own"))
    assert rows.join(texts, "doc_id").filter("own = restored_sha256").count() == texts.count()
