"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünïcode İ ß \N{GRINNING FACE} 漢字 no\N{NO-BREAK SPACE}break\x00nul\x1c",
    "it's  <|endoftext|> they'll\n\n  end ",
    "x" * 3000,
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_words(seed, length, vocab_size=50_000):
    """Generate random words, making every fourth a stop word to satisfy the quality rules."""
    rng = random.Random(seed)

    def make_word(word_id):
        return "".join(random.Random(word_id).choices(string.ascii_lowercase, k=6))

    return [
        (
            make_word(rng.randrange(vocab_size))
            if position % 4
            else rng.choice(["the", "of", "and"])
        )
        for position in range(length)
    ]


def generate_sentence(seed, length):
    return " ".join(generate_words(seed, length))


def make_edge_case_rows(first_id=1000):
    """Build rows with edge-case texts, a duplicate row, an id with two texts and a null id."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    duplicate = (first_id + 100, generate_sentence("twice", 60))
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id, generate_sentence("same id", 60)),
        (None, generate_sentence("no id", 60)),
    ]


# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row doc token count counts lines removed digest kept _salt a.b".split()
)


def make_documents_df(spark, rows):
    """Build a documents DataFrame with extra columns that collide with internal column names."""
    extra_cols = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return make_df(spark, "doc_id bigint, text string", *rows).selectExpr(
        "*", *extra_cols
    )
