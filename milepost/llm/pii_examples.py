"""Generate labelled PII examples for an unlabelled corpus by inserting synthetic PII and hard negatives into its text.

Template placeholders: ``#`` is a digit, ``N`` a digit from 2 to 9, ``x`` a hexadecimal digit, ``*`` a letter or digit,
``B`` an integer from 0 to 255 and ``W`` a random lowercase word.
"""

import re
import string
from collections.abc import Iterable, Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import rows_to_batches
from milepost.llm.pii_spans import (
    CUES,
    NON_PII_CUES,
    KINDS,
    Span,
    iban_remainder,
    passes_luhn,
)
from milepost.llm.tasks import ensure_package_shipped
from milepost.sources.workspace import stage

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})

# Formats that identify the PII kind without any context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        *("W.W@W.com", "W##@W#.W.org", "Wé.##@W.es"),
        *("W [at] W [dot] net", "W(at)W.de", "W.W at W dot com", "W @ W.fr"),
    ],
    "ip": [
        "B.B.B.B",
        "2xxx:xxx:xxxx:xx:xxxx:xxxx:xxx:xxxx",
        "2xxx:xxx::xxxx:xx",
        "fe80::xxxx:xxxx",
    ],
    "card": [
        "N" + "#" * 15,
        "4### #### #### ####",
        "5###-####-####-####",
        "37## ###### #####",
        "4###.####.####.####",
    ],
    "phone": [
        *("+1 (###) ###-####", "+N# ### #######", "+N##########"),
        *("(N##) N##-####", "N##-N##-####", "0N ## ## ## ##"),
    ],
    "iban": [
        "DE00 #### #### #### #### ##",
        "FR00#######################",
        "ES00 #### #### #### #### ####",
    ],
    "ssn": ["###-##-####"],
    "secret": ["sk_" + "*" * 32, "ghp_" + "*" * 36],
}
# Formats that count as PII only when preceded by a cue word.
_AMBIGUOUS_TEMPLATES = {
    "card": ["N" + "#" * 15, "4### #### #### ####"],
    "phone": [
        "N#########",
        "N##-####",
        "0N# #######",
        "0N##/######",
        "N##.N##.####",
        "N## ### ###",
    ],
    "ssn": ["#########", "### ## ####"],
    "secret": ["x" * 32, "x" * 40, "*" * 24],
}
_NON_PII_TEMPLATES = [
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#/1#/20##",
        "1#:0#:3#",
        "19##-20##",
        "19## 19## 20## 20##",
    ),
    *(
        "N ### ###",
        "N.###.###.###",
        "N#####.##",
        "0.#########",
        "## ## # ### ## # ##",
        "N.#.##.#.##",
        "9##.9##.#.#",
    ),
    *(
        "978-#-###-#####-#",
        "W@#.#.#",
        "W-W-W-W-W-20##",
        "W/W/W/W/W##",
        "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx",
    ),
]
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "N": "23456789",
    "x": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_CUE_TEMPLATES = ["{} {}", "{}: {}", "{} is {}", "{} no. {}", '{} = "{}"']
_VALUES_PER_TEXT = 4


def generate_synthetic_examples(
    documents: DataFrame, examples: int = 2000, max_documents: int = 200
) -> DataFrame:
    """Generate ``examples`` rows of ``text`` and ground-truth ``spans`` from at most ``max_documents`` documents.

    Source words containing a digit or an at sign are dropped, since they may be unlabelled PII. Null texts are
    skipped, and random words are used as filler if there is no source text. The output is deterministic.
    """
    sampled_df = (
        documents.select("text")
        .where("text IS NOT NULL")
        .orderBy(F.xxhash64("text"))
        .limit(max_documents)
    )
    # Use fewer slots than documents so that almost no slot is empty.
    num_slots = max_documents // 4 + 1
    slot_texts_df = sampled_df.groupBy(
        F.pmod(F.hash("text"), F.lit(num_slots)).alias("slot")
    ).agg(
        F.make_valid_utf8(
            F.array_join(F.sort_array(F.collect_list("text")), " ")
        ).alias("text")
    )
    seeds_by_slot = documents.sparkSession.range(examples).groupBy(
        (F.col("id") % num_slots).alias("slot")
    )
    tasks_df = seeds_by_slot.agg(F.collect_list("id").alias("seeds")).join(
        slot_texts_df, "slot", "left"
    )
    return stage(
        ensure_package_shipped(tasks_df).mapInArrow(
            _generate_example_batches, from_arrow_schema(_EXAMPLE_SCHEMA)
        )
    )


def generate_example(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    """Build a short text from ``words`` and a few synthetic values, and return it with its PII spans."""
    text, spans = "", []
    for _ in range(_VALUES_PER_TEXT):
        start, num_words = rng.randrange(len(words) + 1), rng.choice([0, 3, 8, 12])
        filler = words[start : start + num_words] or [
            _fill_template("W", rng) for _ in range(num_words)
        ]
        text += "".join(f"{word} " for word in filler)
        kind, cue, value = _sample_value(rng)
        prefix, suffix = (
            rng.choice(_CUE_TEMPLATES).format(cue, "\0").split("\0")
            if cue
            else ("", "")
        )
        if rng.random() < 0.1:
            prefix, value = prefix.upper(), value.upper()
        if kind:
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
        text += prefix + value + suffix + rng.choice([" ", " ", ". ", ", ", "\n", "! "])
    return text, spans


def _generate_example_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def generate_task_examples(text: str | None, seeds: list[int]) -> Iterator[tuple]:
        words = [
            word
            for word in (text or "").split()
            if len(word) < 40 and not re.search("[0-9@]", word)
        ]
        return (generate_example(words, Random(seed)) for seed in seeds)

    tasks = (
        task
        for batch in batches
        for task in batch.select(["text", "seeds"]).to_pylist()
    )
    return rows_to_batches(
        (example for task in tasks for example in generate_task_examples(**task)),
        _EXAMPLE_SCHEMA,
    )


def _sample_value(rng: Random) -> tuple[str | None, str | None, str]:
    """Return a random ``(kind, cue, value)``. The kind is None for a hard negative, and the cue word is optional."""
    draw = rng.random()
    if draw < 0.45:
        kind = rng.choice(KINDS)
        value = _with_check_digits(
            kind, _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), rng)
        )
        return kind, rng.choice([None, rng.choice(CUES[kind])]), value
    if draw < 0.8:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        value = _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), rng)
        if draw < 0.6:
            return kind, rng.choice(CUES[kind]), value
    else:
        value = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
    return None, rng.choice([None, rng.choice(NON_PII_CUES)]), value


def _fill_template(template: str, rng: Random) -> str:
    def expand(symbol: str) -> str:
        if symbol == "W":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return (
            str(rng.randrange(256))
            if symbol == "B"
            else rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol))
        )

    return "".join(map(expand, template))


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            candidate
            for candidate in candidates
            if passes_luhn(re.sub("[^0-9]", "", candidate))
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value
