"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re

from pyspark.sql.functions import lit

from lapsewise.runtime.literals import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh sh ly".split(),
    "de": "sch ein ung keit ver ge ach ö ü ß tz pf lich zu".split(),
    "es": "ción ado que rr ll ñ os ja ue mente ci ó ra ez".split(),
    "el": "και το πο ση να ει μα ρο λι της".split(),
}

# Names that collide with operators' output or intermediate columns, plus some that need quoting.
CLASHING_NAMES = [
    *"score SIZE shard slot count copy draw weight row key tag spans start n_words".split(),
    *"lang_pred label text_key row_key root stratum plan locator digest pseudonyms".split(),
    *"_salt _key _place _tag _spans _cleaned _verdict _plan _draw _copy _outcome".split(),
    *["_stratum", "_metadata", "doc", "cells", "content", "a.b", "x`y"],
]


def prose(dice, n_words, lang="en"):
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(dice.choices(syllables, k=dice.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(dice, text, n_edits):
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        position = dice.randrange(len(words) + 1)
        words[position : position + dice.randint(0, 1)] = prose(
            dice, dice.randint(0, 1)
        ).split()
    return " ".join(words)


def tokenize_text(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def documents(spark, rows):
    """Build a documents DataFrame from (id, text) tuples with optional language and source."""
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return literal_table(spark, rows_with_length, DOCUMENT_SCHEMA)


def make_edge_case_rows():
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows/ids."""
    rng = random.Random(1)
    text_a, text_b, text_c, long_text = (prose(rng, n) for n in (40, 30, 20, 60_000))
    return [
        (1, text_a, "en", "web"),
        (1, text_a, "en", "web"),
        (1, text_b, "en", "web"),
        (2, text_a.upper(), None, None),
        (3, None, "en", "web"),
        (4, "", "de", ""),
        (5, " \t\n\x0b\x0c\r ", None, "books"),
        (6, long_text, "en", "books"),
        (7, f"{long_text} {text_c}", "en", "books"),
        (8, "no\u00a0break\u2028here \x1c \x00 É🌿", "de", "Zürich"),
        (9, "12 34 --", "en", "web"),
        (None, text_c, "en", None),
        (None, text_c, "en", None),
        (None, text_b, None, "web"),
        (None, None, None, None),
        (-(2**63), prose(rng, 25, "de"), "de", "web"),
        (2**63 - 1, prose(rng, 25, "de"), "de", "web"),
    ]


def with_clashing_columns(df):
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def assert_extra_columns_preserved(df, replaced_cols=()):
    """Assert that column names are unique and extra columns not in ``replaced_cols`` are intact."""
    table = df.toArrow()
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    for name in set(CLASHING_NAMES) - set(replaced_cols):
        assert set(table[name].to_pylist()) == {"extra"}, name


def has_no_python_udfs(df, capsys):
    df.explain()
    return not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
