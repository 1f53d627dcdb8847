"""Small test corpora. All texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "Two words",
    "nul\x00byte and \x1c\x85\xa0  unusual　spaces\r\n\x0b\x0c",
    "é Å ΟΔΟΣ İstanbul ǅ ß ﬁ 한한 漢字 😀👩‍👩‍👧 ½ ٣ ²",
    "it's we'll they're I'VE 'tis ''s !'s 'r 'l 'v' 'rx 'l'l o'clock'",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|≯ <|endof  <|endoftext|>  \n\n",
    "a" * 3001,
    "b" + "ab" * 1500 + " " + "!" * 777,
    "word " * 600,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with a few frequent stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo pe du an el or is um ba ge hu zi fo".split()
    tokens = [
        (
            rng.choices(["the", "of", "and", "to", "in"], [8, 4, 3, 2, 1])[0]
            if rng.random() < 0.4
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark, texts, ids=None):
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return spark.createDataFrame(
        [(doc_id, text, "xx", None, len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def add_conflicting_columns(df, *names):
    """Add wrongly typed columns whose names collide with an operator's own columns."""
    return df.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in (*names, "odd.name"))
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}
