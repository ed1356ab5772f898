"""Small synthetic text corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.sources.workspace import create_small_dataframe

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es or nt ea ti st".split(),
    "bb": "sch ung ei ch ge be ver keit ü ö ä au ie tz pf en er".split(),
    "cc": "ка ро ми ту ля зо ше вы ни да пе су".split(),
}
_VOCABULARIES = {
    lang: [
        "".join(parts)
        for length in (1, 2, 3)
        for parts in product(syllables, repeat=length)
    ]
    for lang, syllables in SYLLABLES.items()
}
_ZIPF_CUM_WEIGHTS = {
    lang: list(accumulate(1 / (rank + 5) for rank in range(len(words))))
    for lang, words in _VOCABULARIES.items()
}

# Column names that the operators also use internally, for testing name collisions.
COLLIDING_COLUMNS = "row others count root identity copy kept score ids anchor block_id trusted number size a.b".split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language with Zipf-distributed word frequencies."""
    return " ".join(
        random.Random(seed).choices(
            _VOCABULARIES[lang], cum_weights=_ZIPF_CUM_WEIGHTS[lang], k=n_words
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "One"),
    (9005, "  ÉCOLE école\x1cİ \x00 日本語 🙂🙂  é it's\r\n"),
    (9006, "x" * 3000),
    (9007, generate_text(9007, 12_000)),
    (9008, generate_text(9008, 70)),
    (9008, generate_text(9008, 70)),
    (9009, generate_text(9009, 70)),
    (9009, generate_text(9010, 70)),
    (None, generate_text(9011, 70)),
    (None, None),
    (-5, "12 345 ### ..."),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions, adding ``COLLIDING_COLUMNS`` to expose name collisions."""
    return (
        create_small_dataframe(spark, rows, schema)
        .repartition(3)
        .select("*", *[lit(name).alias(name) for name in COLLIDING_COLUMNS])
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def with_colliding_columns(rows: Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, with the extra column values that ``documents`` adds."""
    return to_multiset((*row, *COLLIDING_COLUMNS) for row in rows)
