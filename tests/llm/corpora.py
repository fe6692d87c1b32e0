"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.sources.local import create_local_df

DOCUMENT_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "fields",
        "finding",
        "rank",
        "row",
        "id",
        "data",
        "spans",
        "site",
        "line",
        "node",
    ),
    *(
        "cell",
        "probability",
        "selected",
        "kept",
        "kept_text",
        "score",
        "fingerprint",
        "start",
    ),
    "a.b",
)

_FUNCTION_WORDS = ("the", "of", "and", "a", "is", "to")
_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "vé",
    "ñor",
    "bil",
    "sto",
    "qua",
    "dun",
    "pe",
)


def generate_prose(seed: int, words: int = 120, words_per_line: int = 20) -> str:
    """Generate lines of random pseudo-words mixed with English function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    tokens = [generate_word() for _ in range(words)]
    return "\n".join(
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, words, words_per_line)
    )


def make_near_duplicate(text: str, seed: int, edits: int = 1) -> str:
    """Return a near-duplicate of the text with `edits` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) pairs with nulls, blanks, a very long text, duplicate rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "solo"),
        (5, generate_prose(5)),
        (5, generate_prose(5)),
        (6, generate_prose(6)),
        (6, generate_prose(7)),
        (None, generate_prose(8)),
        (None, None),
        (None, generate_prose(6)),
        (-(2**63), "Ünï cödé   漢字 😀  two  spaces \x00 it's <|endoftext|> end \n"),
        (2**63 - 1, generate_prose(9, words=40_000)),
    ]


def documents(spark, texts: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs. Some lang/source values are null."""
    rows = [
        (
            doc_id,
            text,
            *_get_lang_and_source(doc_id),
            None if text is None else len(text),
        )
        for doc_id, text in texts
    ]
    return create_local_df(spark, rows, DOCUMENT_DDL)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def bag(rows: Iterable[Sequence[object]]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows))


def components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the smallest non-null id in each index's connected component, by brute force."""
    groups = [{i} for i in range(len(ids))]
    for a in range(len(ids)):
        for b in range(a):
            if groups[a] is not groups[b] and has_edge(a, b):
                merged = groups[a] | groups[b]
                for member in merged:
                    groups[member] = merged
    return [min({ids[i] for i in group} - {None}, default=None) for group in groups]


def uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))


def _get_lang_and_source(doc_id: int | None) -> tuple[str | None, str | None]:
    index = doc_id or 0
    return ("en", "de", None)[index % 3], ("web", None)[index % 2]
