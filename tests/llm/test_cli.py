"""End-to-end tests for the corpus operator CLI."""

import json

import pytest

from assayer.llm import cli, warc
from tests.llm.corpora import make_documents_df, generate_sentence
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, source, *options):
        output = f"{tmp_path}/{command}"
        assert cli.main([command, f"{tmp_path}/{source}", output, *options]) == 0
        return tuple(json.loads(capsys.readouterr().out).values())

    return run_command


def test_chained_commands_produce_packed_sequences(spark, tmp_path, run):
    text = generate_sentence("kept", 200)
    item = generate_sentence("item", 30)
    texts = [text, "junk", text, f"{text} more", f"{generate_sentence(5, 60)} {item}"]
    make_documents_df(spark, enumerate(texts, 1)).write.parquet(f"{tmp_path}/docs")
    make_df(spark, "item_id bigint, text string", (1, item)).write.parquet(
        f"{tmp_path}/items"
    )
    assert run("quality", "docs") == (5, 4)
    assert run("lines", "quality") == (4, 3)
    assert run("dedup", "lines") == (3, 2)
    assert run("decontaminate", "dedup", "--items", f"{tmp_path}/items") == (2, 1)
    assert run("tokens", "decontaminate") == (1, 1)
    run("pack", "decontaminate", "--end-id", "2", "--capacity", "128")
    token_stats = spark.read.parquet(f"{tmp_path}/tokens").first()
    sequences = spark.read.parquet(f"{tmp_path}/pack").collect()
    assert token_stats.doc_id == 1
    assert sum(len(sequence.ids) for sequence in sequences) == 4 * (
        token_stats.n_tokens + 1
    )


def test_secrets_outputs_one_row_per_finding(spark, tmp_path, run):
    # This is a fake password used only for testing.
    make_documents_df(spark, [(1, "password=q7Rm2Zk9Wx4Ty"), (2, None)]).write.parquet(
        f"{tmp_path}/docs"
    )
    assert run("secrets", "docs", "--repository", "doc_id", "--owner", "a.b") == (2, 1)
    secrets_df = spark.read.parquet(f"{tmp_path}/secrets").select(
        "doc_id", "start", "end", "verdict"
    )
    assert_rows_equal(secrets_df, [(1, 9, 22, "live")])


def test_score_excludes_held_out_rows_from_training(spark, tmp_path, run):
    make_documents_df(spark, [(1, "a b"), (2, "a c")]).write.parquet(f"{tmp_path}/docs")
    assert run("score", "docs", "--held-out", "doc_id = 2") == (2, 2)
    scores_df = spark.read.parquet(f"{tmp_path}/score").select(
        "doc_id", "n_known", "train_tokens"
    )
    assert_rows_equal(scores_df, [(1, 3, 3), (2, 2, 3)])


def test_classifies_urls_and_archives_pages(spark, tmp_path, run):
    rows = [(1, "http://a.example/open/1", "one"), (2, "http://a.example", "two")]
    pages_df = make_df(spark, "page_id bigint, url string, html string", *rows)
    pages_df.write.parquet(f"{tmp_path}/pages")
    assert run("urls", "pages", "--block", "Example", "--allow", "a.example/open/") == (
        2,
        2,
    )
    verdicts_df = spark.read.parquet(f"{tmp_path}/urls").select("page_id", "verdict")
    assert_rows_equal(verdicts_df, [(1, "allow"), (2, "block")])
    assert run("archive", "pages") == (2, 1)
    assert warc.read_archive(spark, f"{tmp_path}/archive").count() == 2


@pytest.mark.parametrize(
    "source, output", [("absent", "new"), ("ids", "new"), ("ids", "ids")]
)
def test_invalid_paths_and_columns_fail_fast(spark, tmp_path, capsys, source, output):
    spark.range(1).write.parquet(f"{tmp_path}/ids")
    assert cli.main(["quality", f"{tmp_path}/{source}", f"{tmp_path}/{output}"]) == 1
    assert capsys.readouterr().err.startswith("assayer.llm: ")
    assert not (tmp_path / "new").exists()
