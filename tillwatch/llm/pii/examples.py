"""Generate annotated examples for an unlabelled corpus by inserting synthetic PII into its text.

All values are randomly generated from templates, not taken from real people.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, pmod, substring, xxhash64

from tillwatch.llm.common.groups import sample_training_rows
from tillwatch.llm.common.workers import ship_package, sanitized_text
from tillwatch.llm.pii.candidates import CONTEXT_KEYWORDS, KEY_PREFIXES
from tillwatch.llm.pii.patterns import Span, extract_digits, passes_luhn

# Template syntax: <d4> is four characters from alphabet d, <d2-5> is two to five, <a|b> is a or b.
_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "x": "0123456789abcdef",
    "k": string.ascii_uppercase + string.digits,
    "w": string.ascii_letters + string.digits,
}
_PLACEHOLDER = regex.compile(r"<(?:([a-z])(\d+)(?:-(\d+))?|([^<>]*))>")
_SECRET_NAME = (
    "<password|passwd|pwd|secret|token|api_key|access_token|client_secret|apikey>"
)
_YEAR = "<19|20><d2>"
_MONTH = "<0|1><1|2>"
_DAY = "<0|1|2><d1>"

# Templates for PII values. Braces enclose the value, and the rest is its context.
_PII_TEMPLATES = {
    "email": [
        "{<l3-8><.|_|><l0-6><d0-2>@<l4-8>.<com|org|de|fr|co.uk>}",
        "{<l2-5><é|ü|ñ><l1-4>@<l2-5><ö|é|><l2>.<com|es|de>}",
        "{<l3-9>< [at] |(at)|[at]| at ><l4-8>< [dot] |(dot)|[dot]| dot ><com|org|net>}",
    ],
    "ip": [
        "{2<x3>:<x4>:<x1-4>:<x4>:<x1-4>:<x4>:<x3-4>:<x4>}",
        "{<2001|fe80>:<x3-4>::<x4>:<x1-4>}",
    ],
    "card": [
        "{<d16>}",
        "{<4|5><d15>}",
        "{<d4> <d4> <d4> <d4>}",
        "{<d4>-<d4>-<d4>-<d4>}",
        "{3<4|7><d2> <d6> <d5>}",
    ],
    "phone": [
        "{+1 (<d3>) <d3>-<d4>}",
        "{(<d3>) <d3>-<d4>}",
        "{<+1-|><d3>-<d3>-<d4>}",
        "{<d3>.<d3>.<d4>}",
        "{+<d2> <d2-3> <d3-4> <d3-4>}",
        "{<+33 |0><d1> <d2> <d2> <d2> <d2>}",
        "{<+49 |0><d2-3>< |/><d7-8>}",
        "{+<d10-13>}",
        "<phone|tel.|call|mobile|fax>< |: >{<d3>< |><d3>< |><d3-4>}",
    ],
    "ssn": ["{<d3>-<d2>-<d4>}", "<ssn|social security number>< |: >{<d9>}"],
    "iban": ["{<DE|ES|FR|GB><d20-25>}", "{<DE|ES|FR><d2> <d4> <d4> <d4> <d4> <d2-4>}"],
    "secret": [
        f"{_SECRET_NAME}<=| = |: >{{<x12-40>}}",
        f'{_SECRET_NAME}<=| = |: >"{{<x16-64>}}"',
        f'{_SECRET_NAME}<=| = |: >"{{<w8-40>}}"',
        f"{_SECRET_NAME}<=|: >{{<l3-8><!|@|#|_|><d3-4>}}",
        "{<AKIA|ASIA><k16>}",
        "{<AKIA|ASIA><u12><k4>}",
        f"{{<{'|'.join(KEY_PREFIXES[2:])}><w24-40>}}",
        "Bearer {<w24-48>}",
    ],
}
# Non-PII formats that the candidate generators match as false positives.
_HARD_NEGATIVE_TEMPLATES = [
    f"{_YEAR}-{_MONTH}-{_DAY}",
    f"{_DAY}/{_MONTH}/{_YEAR}",
    f"{_DAY}.{_MONTH}.{_YEAR}",
    f"{_YEAR}-{_MONTH}-{_DAY} <d2>:<d2>:<d2>",
    f"{_YEAR}<-| >{_YEAR}",
    f"{_YEAR} {_YEAR} {_YEAR} {_YEAR} {_YEAR}",
    "<d1-3> <d1-3> <d1-3> <d1-3> <d1-3> <d1-3> <d1-3>",
    "<$||EUR ><d5-9>.<d2>",
    "<d1-3> <d3> <d3>",
    "<d1-3>.<d3>.<d3>",
    "<-|+|><d1-2>.<d5-14>",
    "<d7-13>",
    "<version |v|build ><d1-2>.<d1-2>.<d3-5>.<d1-4>",
    "ISBN <978|979>-<d1>-<d4>-<d4>-<d1>",
    "<order|invoice|serial|tracking|ticket|sku>< | #|: | no. ><d7-19>",
    "<order|invoice|serial|tracking>< | #|: ><d16>",
    "<order|invoice|serial|sku> <d3-4>-<d2-4>-<d4-7>",
    "<commit|sha|checksum>< |: |=><x40>",
    "<x8>-<x4>-<x4>-<x4>-<x12>",
    "<l4-8><=|: | = ><l6-12>",
    '<l4-8><=| = >"<l4-8><-|_|.><l2-5><d0-2>"',
    "<l4-8>=<d6-10>",
    "<SPDX-License-Identifier|License>: <Apache|GPL|BSD|CC-BY>-<d1>.<d1><|-only>",
    "<l4-8>_<l4-8>_<l4-8><d0-2>",
    "<l4-7><u1><l4-7><u1><l4-7>",
    "<u16-24>",
    "<l4-8>@<d1>.<d1-2>.<d1>",
    "<l1-12> at <l1-12>.<d1-2>",
    "<l1-12> at <l4-9>.<com|org>",
    "<l1-12> at <d1-3>.<d1-3><|.0.0>",
    "https://<l5-8>.<com|org>/<l3-8>/<d4-9>",
]
_SUFFIXES = [
    "",
    "",
    "",
    "",
    ".",
    ",",
    ";",
    ")",
    "!!",
    "?",
    "***",
    "###",
    "$$$",
    "%",
    "&",
]
_PASSAGE_CHARS = 400


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: regex.Match) -> str:
        alphabet, min_length, max_length, choices = match.groups()
        if alphabet is None:
            return rng.choice(choices.split("|"))
        length = rng.randint(int(min_length), int(max_length or min_length))
        return "".join(rng.choices(_ALPHABETS[alphabet], k=length))

    return _PLACEHOLDER.sub(fill_placeholder, template)


def _generate_pii_value(rng: random.Random) -> tuple[str, str, str, str]:
    """Generate a random PII value with its context, as (kind, prefix, value, suffix)."""
    (kind,) = rng.choices(
        list(_PII_TEMPLATES), [len(templates) for templates in _PII_TEMPLATES.values()]
    )
    prefix, value, suffix = regex.split(
        "[{}]", _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
    )
    # A mistyped card number is still PII, so only some get a valid Luhn check digit.
    if kind == "card" and rng.random() < 0.6:
        variants = (value[:-1] + digit for digit in string.digits)
        value = next(
            number for number in variants if passes_luhn(extract_digits(number))
        )
    if not prefix and rng.random() < 0.3:
        prefix = rng.choice(CONTEXT_KEYWORDS[kind].split()) + rng.choice([" ", ": "])
    if prefix and rng.random() < 0.1:
        prefix, value = prefix.upper(), value.upper()
    return kind, prefix, value, suffix


def generate_synthetic_example(
    seed: int, passages: Sequence[Sequence[str]]
) -> tuple[str, list[Span]]:
    """Return a line that mixes passage words with PII and hard negatives, and its PII spans."""
    rng = random.Random(seed)
    words = rng.choice(passages)
    line, spans = "", []
    for _ in range(3):
        start = rng.randrange(len(words))
        line += "".join(
            f"{word} " for word in words[start : start + rng.choice([0, 2, 4, 6])]
        )
        if rng.random() < 0.5:
            kind, prefix, value, suffix = _generate_pii_value(rng)
            spans.append(Span(kind, len(line + prefix), len(line + prefix + value)))
            line += prefix + value + suffix
        else:
            line += _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        line += rng.choice(_SUFFIXES) + " "
    return line + " ".join(words[: rng.randrange(3)]), spans


def _generate_example_batches(
    passages: Sequence[Sequence[str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    for batch in batches:
        lines, spans = zip(
            *(
                generate_synthetic_example(seed, passages)
                for seed in batch["id"].to_pylist()
            )
        )
        yield pa.record_batch(
            {"text": lines, "spans": pa.array(spans, pa.list_(span_type))}
        )


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 6_000, n_passages: int = 500
) -> DataFrame:
    """Generate rows of ``text`` and ``spans`` using words from ``n_passages`` short, random passages.

    Passage words that could themselves be PII are filtered out, so every PII value is annotated.
    """
    start = (
        pmod(xxhash64("text"), greatest(F.length("text") - _PASSAGE_CHARS, lit(1))) + 1
    )
    passage = substring("text", start.cast("int"), _PASSAGE_CHARS).alias("passage")
    doc_passages = docs.select(sanitized_text()).select(passage)
    sampled = sorted(
        sample_training_rows(doc_passages, lit(docs.count()), n_passages).collect()
    )
    filtered_passages = [
        [w for w in text.split() if not regex.search(r"[\d@=:]", w)]
        for text, _ in sampled
    ]
    passages = [words for words in filtered_passages if words] or [["text"]]

    spark = docs.sparkSession
    ship_package(spark)
    return spark.range(n_examples).mapInArrow(
        partial(_generate_example_batches, passages),
        "text string, spans array<struct<kind string, start int, end int>>",
    )
