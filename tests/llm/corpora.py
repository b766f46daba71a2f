"""Small synthetic corpora and pure-Python reference implementations for testing operators."""

import random
import re

from holdfast.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
CONFLICTING_COLUMN_NAMES = (
    "key",
    "doc",
    "count",
    "block",
    "start",
    "size",
    "host",
    "result",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "two  words ",
    "   leading, and trailing   \n\n",
    "ΟΔΟΣ İstanbul Straße e\u0301 ǅ ﬁ",
    "no\u00a0break\u2003wide \u2028 \x85 \x1c \x00 end",
    "日本語のテキスト 🙂👩‍👩‍👧 русский текст",
    "it's they'RE 'll 1234.5 a'\n's",
    "<s> a</s> <unk> <|endoftext|>x \n<|startoftext|> <|ENDOFTEXT|>",
    "marks ▁ and▁▁ spaces▁ ▁x ā b",
    " " * 70 + "x" + "\r\n" * 9 + "y;\r",
    "a" * 3000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words((text or "").encode().lower().decode())


def extract_shingles(text, size):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def generate_text(rng, num_words, vocabulary=5000):
    """Generate a text of random words from a synthetic vocabulary."""
    syllables = ["th", "er", "on", "ä", "in", "é", "st", "ou", "ble", "ñ"]
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def replace_random_words(rng, text, num_edits):
    """Return the text after `num_edits` random word substitutions."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, vocabulary=3)
    return " ".join(words)


def generate_long_text():
    return generate_text(random.Random(1), 150_000)


def make_documents_df(spark, texts, sources=("web",), ids=None):
    """Build a shuffled, multi-partition DataFrame with extra columns to expose name collisions."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (i, text, sources[n % len(sources)])
        for n, (i, text) in enumerate(zip(ids, texts))
    ]
    random.Random(0).shuffle(rows)
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMN_NAMES)]
    )
    return create_local_dataframe(
        spark, [row + CONFLICTING_COLUMN_NAMES for row in rows], schema
    ).repartition(3)


def by_id(frame, key="doc_id"):
    """Collect a DataFrame as a list of dictionaries, sorted by `key` with nulls last."""
    return frame.toArrow().sort_by(key).to_pylist()
