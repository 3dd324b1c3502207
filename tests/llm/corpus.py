"""Small test corpora. All texts are synthetic."""

import random

import numpy as np

from orderloom.sources.tables import create_local_dataframe


def random_text(num_words: int, seed: int = 0, topic: str = "") -> str:
    """Generate mostly unique random words, or sample from a 60-word vocabulary for ``topic`` if given."""
    rng = random.Random(seed)
    if topic:
        return " ".join(
            f"{topic}{rng.choice('abcdef')}{rng.choice('ghijklmnop')}"
            for _ in range(num_words)
        )
    return " ".join(
        "".join(rng.choices("aeioulnrst", k=rng.randint(4, 9)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "A",
    "one two three four",
    " one\ttwo\nthree  four ",
    "no break spaces\u0085and\x1cseparators\x00inside",
    " ",
    "Ünï İstanbul, ΟΔΟΣ ǅ é J̌ straße's I'LL don't! ×÷ µª",
    "😀 日本語のテキスト 😀 👩‍👩‍👧 \U0010ffff",
    "end<|endoftext|>next <|startoftext|>, <|ENDOFTEXT|> </w> a</w> <s> <0x41>",
    "3.14 x2,y ...!!! 'quoted' (brackets) it's' Word's, #*$%&|<>",
    "line\nline\n\n\nline \n \nline",
    "ha " * 3000,
    "x" * 20_000,
    random_text(40_000, seed=1),
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "score kept bucket node shard route rank spans tokens known row host path paths rule toxic size".split()


def with_conflicting_columns(df):
    """Add columns with conflicting or unusual names, which operators must ignore without failing."""
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in _CONFLICTING_COLUMNS),
        "map('a', 1) AS `meta.data x`",
    )


def make_documents(spark, texts, ids=None):
    """Create a multi-partition DataFrame of ``texts``, numbered from 0 unless ``ids`` are given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_conflicting_columns(
        create_local_dataframe(spark, "doc_id bigint, text string", rows)
    )


def make_pages(spark, rows):
    """Create a DataFrame from ``(page_id, url, html)`` rows."""
    return with_conflicting_columns(
        create_local_dataframe(spark, "page_id bigint, url string, html string", rows)
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def split_on_whitespace(text):
    """Split ``text`` on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def unpack_token_ids(token_ids):
    """Decode binary-packed token ids into a list of integers."""
    return np.frombuffer(token_ids, "<u4").tolist()
