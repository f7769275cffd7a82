"""Generate labelled training sentences from templates, for when no annotated data is available.

All values are synthetic. In a format string, ``#`` is a digit, ``%`` a hexadecimal digit, ``~`` a
lower-case letter, ``^`` an upper-case letter or digit, and ``*`` any letter or digit.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.llm.pii.candidates import CONTEXT_KEYWORDS
from tillhouse.runtime.literals import sql_value

_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}


class ExampleTemplate(NamedTuple):
    """Value formats (``shapes``) and prefixes (``leads``), labelled with a PII kind or as harmless."""

    kind: str
    shapes: tuple[str, ...]
    leads: tuple[str, ...]


def _keyword_prefixes(topic: str) -> tuple[str, ...]:
    return tuple(
        keyword + separator
        for keyword in CONTEXT_KEYWORDS[topic]
        for separator in (" ", ": ", " is ", "=", ' = "')
    )


HARMLESS = "harmless"

_NEUTRAL_PREFIXES = ("~~~~~ ", "~~~ ~~, ", "~~~~: ", "~~~~~~ = ", "~~~~. ")
_PHONE_FORMATS = (
    "###-###-####",
    "###.###.####",
    "0## ### ####",
    "0###/#######",
    "0## #### ####",
)
_CARD_FORMATS = (
    "4### #### #### ####",
    "5###-####-####-####",
    "4###############",
    "37## ###### #####",
)
_TAX_NUMBER_FORMATS = ("#########", "### ## ####")
_IBAN_FORMATS = (
    "DE## #### #### #### #### ##",
    "FR#########################",
    "GB## ^^^^ #### #### ##",
)
_SECRET_KEY_FORMATS = (
    "%" * 16 + "#%",
    "%" * 31 + "#",
    "%" * 39 + "#",
    "*" * 23 + "#",
    "~~~~~##~~",
    "~~~~~~~~##",
)

TEMPLATES = (
    ExampleTemplate(
        "email", ("~~~~.~~~@~~~~~.example", "~~~##@mail.example.com"), _NEUTRAL_PREFIXES
    ),
    ExampleTemplate(
        "email",
        ("~~~~ [at] ~~~~~ [dot] example", "~~~.~~~(at)example.org"),
        _NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(
        "ip",
        ("1##.1#.#.1##", "2001:db8:%%%:%::%%", "2001:db8:%%%%:%:%%%:%%:%%%%:%"),
        _NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(
        "phone",
        ("+1 (###) 555-####", "+49 ## #######", "(###) ###-####"),
        _NEUTRAL_PREFIXES,
    ),
    ExampleTemplate("phone", _PHONE_FORMATS, _keyword_prefixes("phone")),
    ExampleTemplate("card", _CARD_FORMATS, _keyword_prefixes("card")),
    ExampleTemplate("ssn", ("###-##-####",), _NEUTRAL_PREFIXES),
    ExampleTemplate(
        "ssn", ("###-##-####", *_TAX_NUMBER_FORMATS), _keyword_prefixes("ssn")
    ),
    ExampleTemplate("iban", _IBAN_FORMATS, _keyword_prefixes("iban")),
    # Example IBANs published by banks, which have valid check digits.
    ExampleTemplate(
        "iban",
        ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"),
        _NEUTRAL_PREFIXES,
    ),
    ExampleTemplate("secret", _SECRET_KEY_FORMATS, _keyword_prefixes("secret")),
    ExampleTemplate(
        "secret",
        ("AKIA#" + "^" * 15, "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
        _NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(
        HARMLESS,
        (*_PHONE_FORMATS, "###-##-####", *_TAX_NUMBER_FORMATS),
        _keyword_prefixes(HARMLESS),
    ),
    ExampleTemplate(
        HARMLESS,
        (*_CARD_FORMATS, *_SECRET_KEY_FORMATS, "978-#-###-#####-#"),
        _keyword_prefixes(HARMLESS),
    ),
    ExampleTemplate(
        HARMLESS,
        (
            *_CARD_FORMATS,
            *_TAX_NUMBER_FORMATS,
            *_SECRET_KEY_FORMATS,
            *_IBAN_FORMATS,
            "### #### ####",
        ),
        _NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(
        HARMLESS,
        ("20##-0#-1#", "## ### ###", "9##.3##.#.#", "+#.##", "1#:0#:2#:1#"),
        _NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(
        HARMLESS,
        ("~~~/~~~~#/~~~", "~~~~~~_v#", "~~~~-20##-~~~", "##", "####"),
        _NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(
        HARMLESS,
        ("##", "####", "20##-0#-1#"),
        sum(map(_keyword_prefixes, CONTEXT_KEYWORDS), ()),
    ),
)


def generate_training_examples(
    spark: SparkSession, per_template: int = 300, seed: int = 0
) -> DataFrame:
    """Return synthetic sentences as ``doc_id``, ``text`` and ground-truth PII ``spans``."""

    def random_choice_sql(choices: str, salt: int) -> str:
        return f"{choices}[int(pmod(xxhash64(id, {salt}, {seed}), size({choices})))]"

    def template_lookup_sql(values: list[str]) -> str:
        return f"array({', '.join(values)})[int(id % {len(TEMPLATES)})]"

    def template_field_sql(field: str) -> str:
        literal_lists = (
            ", ".join(map(sql_value, getattr(template, field)))
            for template in TEMPLATES
        )
        return template_lookup_sql([f"array({values})" for values in literal_lists])

    placeholder_cases = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', 1 + int(pmod(xxhash64(id, i, {seed}), {len(alphabet)})), 1)"
        for placeholder, alphabet in _PLACEHOLDER_ALPHABETS.items()
    )
    chars_sql = f"transform(split(lead || shape || tail, ''), (c, i) -> CASE c {placeholder_cases} ELSE c END)"
    span_sql = "struct(kind, length(lead) AS start, length(lead || shape) AS end)"
    return (
        spark.range(per_template * len(TEMPLATES))
        .withColumns(
            {name: expr(template_field_sql(name)) for name in ("leads", "shapes")}
        )
        .selectExpr(
            "id",
            f"{template_lookup_sql([sql_value(template.kind) for template in TEMPLATES])} AS kind",
            f"'~~~~~~ ' || {random_choice_sql('leads', -1)} AS lead",
            f"{random_choice_sql('shapes', -2)} AS shape",
            f"""{random_choice_sql("array('', '.', ' ~~~~ ~~', ', ~~~')", -3)} AS tail""",
        )
        .selectExpr(
            "id AS doc_id",
            f"array_join({chars_sql}, '') AS text",
            f"IF(kind = '{HARMLESS}', array(), array({span_sql})) AS spans",
        )
    )
