"""Synthetic text generators and edge-case rows that every operator must handle."""

from random import Random

from meterlake.schemas import LONG, TEXT, build_schema
from tests.support import make_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wa zö".split()

# These names deliberately collide with the operators' output and intermediate columns.
COLLIDING_COLUMN_NAMES = "row key block hash leaf draw tokens epoch counts score node later leaking content start bad".split()
DOCUMENTS_SCHEMA = build_schema(
    doc_id=LONG,
    text=TEXT,
    lang=TEXT,
    source=TEXT,
    **dict.fromkeys(COLLIDING_COLUMN_NAMES, TEXT),
)


def generate_words(seed, num_words, syllables=_SYLLABLES):
    rng = Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words, syllables=_SYLLABLES):
    return " ".join(generate_words(seed, num_words, syllables))


def perturb_text(text, stride, seed=0):
    """Replace, drop or insert a word once every ``stride`` words."""
    rng, words = Random(seed), text.split()
    for i in range(rng.randrange(stride), len(words), stride):
        words[i] = rng.choice([f"x{seed}x{i}", "", f"{words[i]} y{seed}"])
    return " ".join(filter(None, words))


def make_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [
        dict.fromkeys(COLLIDING_COLUMN_NAMES, "extra")
        | dict(zip(DOCUMENTS_SCHEMA.names, row))
        for row in rows
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, records)


def make_edge_case_rows(long_text_words=60_000):
    """Return rows covering null, blank, long and Unicode texts, duplicate rows and IDs, and a null ID."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t"),
        (9003, generate_text("long", long_text_words)),
        *[(9004, generate_text("twice", 30))] * 2,
        (9005, generate_text("one", 30)),
        (9005, generate_text("other", 30)),
        (None, generate_text("nameless", 30)),
        (-9006, "😀   İß 日本語のテキスト\x00"),
    ]
