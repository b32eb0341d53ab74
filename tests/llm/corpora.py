"""Small test corpora. All texts, insults and personal data are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
INSULTS = {
    "en": ["blockwit", "dungmind", "gormling"],
    "de": ["knallkopp", "dusseltier", "grützhirn"],
}

_SYLLABLES = {
    "en": "th he in er an re on ed ing ou st wh ly ble".split(),
    "de": "sch ein ung ch ge be zu keit ä ü pf tz ver ach".split(),
    "fr": "é è eau oi que ment aux ier ç ê elle ai tre pa".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "one two\n",
    "ÉCOLE école Straße ΟΔΟΣ. İstanbul e\u0301 \u0301x",
    "no\u00a0break\u00a0 thin\u2009 \u3000 wide\u0085 next \x1c sep\u2028 line",
    "It's 1,234.50!!! we'll see...'s  .,  a.b,c ;x\n\n\n  y ",
    "世界，你好。 🙂🙂 \U0001f1e9\U0001f1ea \U00032400 \ua7ce",
    "nul\x00byte \x00 <|endoftext|> <unk> ▁ Ā",
    "a a a a a a a a a a a a",
    "x" * 5000,
]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def with_insults(text: str, seed: int, lang: str) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for insult in rng.choices(INSULTS[lang], k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with edge-case, normal and long texts, duplicate texts/rows/ids, and extreme/null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 20 + 15 * seed) for seed in range(12)),
        generate_text(99, 40_000),
        generate_text(1, 35),
    ]
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    rows += [
        rows[20],
        (rows[21][0], "another text"),
        (None, "no id at all"),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
    ]
    random.Random(0).shuffle(rows)
    return rows


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple], *conflicting_columns: str
) -> DataFrame:
    """Create a ``doc_id``/``text`` DataFrame with extra columns whose names collide with an operator's own."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return df.select("*", *(lit("clash").alias(name) for name in conflicting_columns))


def reference_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)
