"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import col, expr, lit

from assayer.execution import stage
from assayer.llm import queries, secret_scan
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal, collect_by_key, make_df, read_table_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_high_confidence_spans(text, whole_match=False):
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_reference_on_edge_case_random_and_long_texts(spark):
    rng = random.Random(2)
    fragments = [
        "Token",
        "API_key",
        "paſſwd",
        "=",
        ": ",
        '"',
        "AKIA",
        "ZZZZ9999",
        "0a1b2c3d",
        "😀",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(150)]
    texts += [
        "token=secret: abcdefghijklmnop",
        "0123456789abcdef é " * 5000,
        "a" * 200_000,
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts), (None, texts[0]), (0, texts[0])]
    scanned_df = secret_scan.scan(
        make_documents_df(spark, rows), col("doc_id"), col("row")
    )
    actual = [
        (
            row.doc_id,
            [(f.kind, f.start, f.end) for f in row.findings if f.kind in SECRET_RULES],
        )
        for row in scanned_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, find_high_confidence_spans(text)) for doc_id, text in rows), key=repr
    )


def test_owner_counts_distinguish_examples_from_live_credentials(spark):
    example_secret, leaked_secret, shared_secret = (
        f"token = {hashlib.md5(bytes(n)).hexdigest()[:15]}" for n in range(3)
    )
    unique_token = "zq_9fK2mXw7Lr4TbY8nVc3Hd"
    common_token = "zq_Hd3cVn8YbT4rL7wXm2Kf9"
    rows = [
        *(
            (n, f"{example_secret} {common_token}", "site", f"owner{n % 3}")
            for n in range(300)
        ),
        *((400 + n, leaked_secret, f"repo{n}", "acme") for n in range(12)),
        (500, shared_secret, "site", "acme"),
        (501, shared_secret, "site", None),
        (600, f"Bearer {unique_token}", None, None),
        (700, "password: your_password_1", "site", "acme"),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, repo string, org string", *rows
    )
    rows_by_id = collect_by_key(
        secret_scan.scan(docs_df, col("repo"), col("org")), "doc_id"
    )

    def get_findings(doc_id):
        return [
            (f.kind, f.repositories, f.owners, f.verdict)
            for f in rows_by_id[doc_id].findings
        ]

    assert get_findings(0) == [("assign", 3, 3, "example")]
    assert get_findings(400) == [("assign", 12, 1, "live")]
    assert get_findings(500) == [("assign", 2, 2, "shared")]
    assert get_findings(600) == [("opaque", 1, 1, "live")]
    assert get_findings(700) == [("assign", 1, 1, "implausible")]
    assert (
        rows_by_id[600].findings[0].secret_sha256
        == hashlib.sha256(unique_token.encode()).hexdigest()
    )


def test_scan_uses_no_python_udfs_and_stages_no_plaintext_secrets(
    spark, monkeypatch, capsys
):
    def stage_spy(df):
        df.explain()
        staged_df = stage(df)
        assert "0a1b2c3d" not in repr(staged_df.collect())
        return staged_df

    monkeypatch.setattr(secret_scan, "stage", stage_spy)
    docs_df = make_documents_df(spark, [(1, "token=0a1b2c3d0a1b2c3d")])
    secret_scan.scan(docs_df, col("doc_id"), col("row")).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_empty_table(spark):
    assert (
        secret_scan.scan(
            make_documents_df(spark, []), col("doc_id"), col("row")
        ).count()
        == 0
    )


def test_reported_spans_cover_full_matches_in_offset_order(spark, tmp_path):
    expected = {
        "😀 Token = '0123456789abcdef'": (1, 0, 1, "assign:2:27,hex:11:27"),
        # The end of the access key overlaps the variable name of the assignment.
        "AKIA0123456789TOKEN=Zq9fK2mXw7Lr": (1, 1, 0, "access:0:19,assign:14:32"),
        "password = Zq9fK2mXw7L": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    docs_df = make_df(spark, "doc_id bigint, text string", *enumerate(expected))
    docs_df.withColumn("source", lit("acme")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(
        queries.secret_findings(spark, str(tmp_path)),
        [
            (
                doc_id,
                *counts,
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
                spans,
                "",
            )
            for doc_id, (*counts, spans) in enumerate(expected.values())
        ],
    )


def test_secret_findings_query_matches_reference(spark, sf_dir):
    def build_expected_row(doc):
        spans = find_high_confidence_spans(doc["text"], whole_match=True)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_RULES)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    high_confidence_spans = expr(
        "concat_ws(',', filter(split(spans, ','), span -> span NOT LIKE 'opaque:%'))"
    )
    result_df = queries.secret_findings(spark, sf_dir)
    assert_rows_equal(
        result_df.select(*result_df.columns[:5], high_confidence_spans),
        map(build_expected_row, read_table_rows(sf_dir, "documents")),
    )
