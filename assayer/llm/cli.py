"""``python -m assayer.llm <command> INPUT OUTPUT``, or the same through ``spark-submit``.

Each command reads a Parquet table and writes a new folder. The filters keep all columns, so the
output of one is the input of the next, and a chain that stopped goes on from its last output.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from assayer.errors import InputError
from assayer.functions.columns import column, require_columns
from assayer.llm import (
    decontamination,
    language_model,
    line_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    token_counts,
    url_filter,
    warc,
)
from assayer.session import build_session
from assayer.storage import files

DOCUMENT_COLUMNS = ("doc_id", "text")
PAGE_COLUMNS = ("page_id", "url", "html")
ITEM_COLUMNS = ("item_id", "text")


def _table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    if not files.exists(spark, path):
        raise InputError(f"There is no table at {path}")
    table = spark.read.parquet(path)
    require_columns(table, columns)
    return table


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that break no quality rule."""
    return _write_and_reload(quality.keep_good(docs), args.output)


def _lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Delete the runs of lines that occurred earlier."""
    return _write_and_reload(
        line_dedup.drop_repeated_runs(docs, args.min_lines, args.min_words), args.output
    )


def _dedup(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return _write_and_reload(near_dedup.keep_one_per_group(docs), args.output)


def _decontaminate(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that hold a copy of a benchmark item."""
    items = _table(docs.sparkSession, args.items, ITEM_COLUMNS)
    return _write_and_reload(
        decontamination.drop_contaminated(docs, items), args.output
    )


def _secrets(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """List every secret with its place, and whether it looks live or is a copied example."""
    require_columns(docs, [args.repository, args.owner])
    scanned = secret_scan.scan(docs, column(args.repository), column(args.owner))
    return _write_and_reload(scanned.select("doc_id", inline("findings")), args.output)


def _score(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Give every document its perplexity under a class model learned from the corpus."""
    return _write_and_reload(
        language_model.score_documents(docs, expr(args.held_out)), args.output
    )


def _tokens(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Count every document's bytes and tokens."""
    return _write_and_reload(
        token_counts.count_tokens(docs, args.tokenizer), args.output
    )


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    pieces = packing.tokenize_and_split(
        docs, args.end_id, args.capacity, args.tokenizer
    )
    return _write_and_reload(
        packing.assemble_sequences(packing.pack(pieces, args.capacity)), args.output
    )


def _urls(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Allow or block every page by its address."""
    return _write_and_reload(url_filter.classify_urls(pages, args.rules), args.output)


def _archive(pages: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Write the pages as a WARC archive. The rows reported are those of its manifest."""
    return warc.write_archive(pages, args.output, warc.Layout(date=args.date))


def _url_rule(verdict: str, text: str) -> url_filter.Rule:
    host, slash, path = text.partition("/")
    return url_filter.Rule(verdict, host.lower(), slash + path)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per operator."""
    parser = argparse.ArgumentParser(prog="assayer.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        handler: Callable, columns: Sequence[str] = DOCUMENT_COLUMNS
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        command.add_argument("input", help=f"a Parquet table with {', '.join(columns)}")
        command.add_argument("output", help="a folder that does not exist yet")
        command.set_defaults(handler=handler, columns=columns)
        return command

    add(_quality)
    lines = add(_lines)
    lines.add_argument("--min-lines", type=int, default=line_dedup.MIN_LINES)
    lines.add_argument("--min-words", type=int, default=line_dedup.MIN_WORDS)
    add(_dedup)
    add(_decontaminate).add_argument(
        "--items", required=True, help="a table with item_id, text"
    )
    secrets = add(_secrets)
    for role in ("repository", "owner"):
        secrets.add_argument(
            f"--{role}", default=role, help=f"the column that names the {role}"
        )
    add(_score).add_argument(
        "--held-out", default="false", help="SQL for rows not to learn from"
    )
    pack = add(_pack)
    pack.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    pack.add_argument("--capacity", type=int, default=packing.CAPACITY)
    for command in (add(_tokens), pack):
        command.add_argument(
            "--tokenizer", help="a tokenizers .json or SentencePiece .model file"
        )
    urls = add(_urls, PAGE_COLUMNS)
    for verdict in (url_filter.ALLOW, url_filter.BLOCK):
        urls.add_argument(
            f"--{verdict}",
            dest="rules",
            action="append",
            default=[],
            type=partial(_url_rule, verdict),
            metavar="HOST/PATH",
        )
    add(_archive, PAGE_COLUMNS).add_argument("--date", default=warc.Layout.date)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print how many rows it read and wrote, and return the exit code."""
    args = build_parser().parse_args(argv)
    spark = build_session()
    try:
        files.require_path_absent(spark, args.output)
        table = _table(spark, args.input, args.columns)
        written = args.handler(table, args)
    except InputError as error:
        print(f"assayer.llm: {error}", file=sys.stderr)
        return 1
    print(
        files.serialize_report(
            {"rows_read": table.count(), "rows_written": written.count()}
        )
    )
    return 0
