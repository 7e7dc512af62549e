"""Generate labelled sentences to train the span tagger when no annotated text is available.

All data is synthetic, built from templates and random characters. Hard negatives, such as dates,
prices and order numbers, train the tagger to avoid false positives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zonalis.llm.pii_patterns import is_valid_card_number
from zonalis.llm.pii_segments import (
    TOP_LEVEL_DOMAINS,
    GIVEN_NAMES,
    MONTHS,
    STREET_SUFFIXES,
    TITLES,
)

N_EXAMPLES = 6_000

# Each template entry is (kind, prefixes, value templates). `#` expands to a random digit, and a
# name in braces refers to a generator in `_fill_template`.
_EMAIL_PREFIXES = ["", "", "", "email ", "write to ", "contact: ", "reach me at "]
_PHONE_PREFIXES = ["call ", "call me at ", "tel. ", "phone: ", "mobile ", "fax "]
_ENTITY_TEMPLATES = [
    (
        "email",
        _EMAIL_PREFIXES,
        ["{user}@{word}.{tld}", "{user}@{word}#.{word}.{tld}", "{user} @ {word}.{tld}"]
        + [
            "{user} @ {word} . {tld}",
            "{user}{at}{word}.{tld}",
            "{user}{at}{word}#.{word}.{tld}",
        ],
    ),
    (
        "email",
        _EMAIL_PREFIXES,
        ["{user}{at}{word}{dot}{tld}", "{word}{dot}{word}{at}{word}{dot}{tld}"],
    ),
    (
        "email",
        _EMAIL_PREFIXES,
        [
            "{user}{at}{word}#{dot}{word}{dot}{tld}",
            "{user}{at}{word}{dot}{word}{dot}{tld}",
        ]
        + ["{word}{dot}##{at}{word}#{dot}{word}{dot}{tld}", "{user}@{word}{dot}{tld}"],
    ),
    (
        "ip",
        ["", "", "ip ", "from ", "host: "],
        [separator.join(["{octet}"] * 4) for separator in (".", "[.]", "{dot}")]
        + [
            ":".join(["{hex}"] * 8),
            "2001:0db8:{hex}:0000:0000:{hex}:####:####",
            "2001:db8::#",
        ]
        + ["2001:db8::{hex}:{hex}", "fe80::{hex}:{hex}:{hex}:{hex}"],
    ),
    ("card", ["", "", "card ", "card number: ", "visa "], ["{card}"]),
    (
        "phone",
        [""] * 6 + _PHONE_PREFIXES,
        [
            "(###) ###-####",
            "(###) ### ####",
            "###-###-####",
            "###.###.####",
            "### ### ####",
        ]
        + ["1-###-###-####", "+# (###) ###-####", "+#-###-###-####"],
    ),
    (
        "phone",
        [""] * 6 + _PHONE_PREFIXES,
        [
            "+## ## #### ####",
            "+## ### #######",
            "+###########",
            "00## ## #######",
            "0##/########",
        ]
        + ["0# ## ## ## ##", "0## #### ####", "0#### ######"],
    ),
    ("phone", _PHONE_PREFIXES, ["##########", "###-####", "### ### ###", "#### ####"]),
    (
        "name",
        ["{title}. ", "{title} ", "my name is ", "Name: "],
        ["{Word}", "{Word} {Word}", "{given} {Word}"],
    ),
    ("name", ["Contact ", "contact: ", "signed, ", "Regards, "], ["{Word} {Word}"]),
    ("name", ["", "", "by "], ["{given} {Word}", "{given} {given}"]),
    (
        "address",
        ["", "", "lives at ", "address: "],
        ["{house} {Word} {street}", "{house} {Word} {Word} {street}"],
    ),
    (
        "birthdate",
        ["born ", "born on ", "date of birth: ", "DOB ", "birthday is "],
        ["{date}"],
    ),
    (
        "ssn",
        ["", "SSN ", "social security number "],
        ["###-##-####", "###-##-####", "### ## ####"],
    ),
    (
        "iban",
        ["", "IBAN "],
        [
            "{XX}## #### #### #### #### ##",
            "{XX}## {XX}{XX} #### #### #### ##",
            "{XX}" + "#" * 20,
        ]
        + ["{XX}## #### #### #### #### #### ###"],
    ),
    (
        "secret",
        [
            'token = "',
            "token: ",
            "api_key=",
            'secret = "',
            "password: ",
            "Bearer ",
            "key = '",
        ],
        ["{hex}" * 10, "{hex}" * 8, "{code}", "{word}#{word}", "{word}-{code}"],
    ),
]
_NEGATIVE_TEMPLATES = (
    None,
    [
        "",
        "",
        "",
        "",
        "on ",
        "in ",
        "order ",
        "version ",
        "page ",
        "at ",
        "no. ",
        "total: ",
        "id ",
    ],
    [
        "#",
        "##",
        "###",
        "####",
        "#####",
        "########",
        "##########",
        "#.#",
        "#.##.#",
        "v#.#.#",
    ]
    + [
        "{date}",
        "{date}",
        "{date}",
        "##:##",
        "##:##:##",
        "19##-20##",
        "###-###",
        "#,###,###",
    ]
    + ["{serial}"] * 4
    + [
        "{house} {house} {house} {house} {house}",
        "#### #### #### #### #### ####",
        "### ### ###",
    ]
    + [
        "{big}.{octet}.{octet}.{octet}",
        "{octet}.{big}.{big}.{octet}",
        "##.####, ##.####",
    ]
    + [
        "ISBN 978-#-###-#####-#",
        "{XX}-#####",
        "{Word} {Word} #.#",
        "{XX} {XX}-{XX} #.#",
    ]
    + [
        "commit " + "{hex}" * 10,
        "{word}#",
        "@{word}",
        "{word} dot {word}",
        "## {word} {word}",
    ]
    + [
        "{title} {word}",
        "name {word}",
        "name of {Word}",
        "contact {word}",
        "## {Word} {word}",
    ]
    + [
        "$#,###.##",
        "##%",
        "www.{word}.{tld}",
        "see {word}.{tld}",
        "{word} at {word} dot {word}",
    ],
)
_FILLER_WORDS = (
    "the of and to in is at on for with as by it that was a de la der die en el".split()
)
_PUNCTUATION = [
    "",
    "",
    "",
    "",
    "",
    "",
    ",",
    ".",
    ".",
    "!!",
    ";",
    " |",
    "***",
    ")",
    "\n",
]


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES
) -> DataFrame:
    """Generate deterministic ``(text, spans)`` rows, each seeded by its row number."""

    def generate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        arrow_schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
        for batch in batches:
            rows = [
                generate_synthetic_example(seed) for seed in batch["id"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return spark.range(n_examples).mapInArrow(generate_partition, schema)


def generate_synthetic_example(seed: int) -> dict:
    """Generate a short text with one or two entities or hard negatives, and its entity spans."""
    rng = Random(seed)
    text = _generate_filler(rng, rng.randrange(4))
    spans = []
    for _ in range(rng.choice([1, 1, 2])):
        kind, prefixes, templates = (
            rng.choice(_ENTITY_TEMPLATES) if rng.random() < 0.6 else _NEGATIVE_TEMPLATES
        )
        prefix, value = (
            _fill_template(rng.choice(options), rng)
            for options in (prefixes, templates)
        )
        if kind:
            start = len(text + prefix)
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
        quote = prefix[-1] if prefix.endswith(("'", '"')) else ""
        punctuation = rng.choice(_PUNCTUATION)
        filler = _generate_filler(rng, rng.randrange(1, 4))
        text += f"{prefix}{value}{quote}{punctuation} {filler if punctuation else filler.lower()}"
    return {"text": text.upper() if rng.random() < 0.03 else text, "spans": spans}


def _generate_filler(rng: Random, n_words: int) -> str:
    templates = (
        rng.choice([rng.choice(_FILLER_WORDS), "{word}", "{Word}"])
        for _ in range(n_words)
    )
    return "".join(
        f"{_fill_template(template, rng)}{rng.choice(_PUNCTUATION)} "
        for template in templates
    )


def _fill_template(template: str, rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def fill_one_of(*templates: str) -> str:
        return _fill_template(rng.choice(templates), rng)

    def random_card_number(luhn_valid: bool) -> str:
        while (
            is_valid_card_number(number := random_string(digits, 16, 16)) != luhn_valid
        ):
            pass
        return rng.choice(["", "", " ", "-", "."]).join(re.findall("....", number))

    obfuscation_format = rng.choice(
        [" [{}] ", " ({}) ", "[{}]", "({})", " {} ", " {} ", " <{}> "]
    )
    convert_case = rng.choice([str.lower, str.lower, str.upper])
    generators = {
        "word": lambda: random_string(ascii_lowercase, 3, 9),
        "Word": lambda: random_string(ascii_lowercase, 3, 9).title(),
        "XX": lambda: random_string(ascii_uppercase, 2, 2),
        "hex": lambda: random_string(digits + "abcdef", 4, 4),
        "code": lambda: random_string(ascii_letters + digits, 9, 32)
        + random_string(digits, 1, 1),
        "user": lambda: fill_one_of(
            "{word}", "{word}.{word}", "{word}##", "{word}.##", "{word}_{word}"
        ),
        "tld": lambda: fill_one_of(*TOP_LEVEL_DOMAINS, "de", "fr", "es"),
        "at": lambda: obfuscation_format.format(convert_case("at")),
        "dot": lambda: obfuscation_format.format(convert_case("dot")),
        "octet": lambda: str(rng.randrange(rng.choice([20, 256, 256]))),
        "big": lambda: str(rng.randrange(256, 1000)),
        "card": lambda: random_card_number(True),
        "serial": lambda: random_card_number(False),
        "title": lambda: rng.choice(TITLES),
        "given": lambda: rng.choice(GIVEN_NAMES),
        "house": lambda: random_string(digits, 1, 4),
        "street": lambda: rng.choice(STREET_SUFFIXES),
        "month": lambda: rng.choice(MONTHS),
        "date": lambda: fill_one_of(
            "19##-##-##",
            "##/##/19##",
            "##.##.20##",
            "## {month} 19##",
            "{month} #, 20##",
        ),
    }
    return re.sub(
        r"#|\{(\w+)\}",
        lambda m: generators[m[1]]() if m[1] else rng.choice(digits),
        template,
    )
