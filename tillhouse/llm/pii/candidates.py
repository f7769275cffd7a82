"""Generate candidate PII spans and the features used to score them.

Every regex runs in linear time without stack growth, even on long runs of digits or letters:
quantifiers are possessive or bounded, and a match can only begin at the start of such a run.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, regexp_replace

from tillhouse.runtime.literals import sql_value

CONTEXT_CHARS = 32


def _rlike_sql(column: str, pattern: str) -> str:
    return f"{column} RLIKE {sql_value(pattern)}"


_LUHN_CHECK_SQL = """IF(length(digits) BETWEEN 12 AND 19, aggregate(
    transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, n) -> total + int(n DIV 10) + n % 10) % 10 = 0, false)"""

# IBAN checksum: move the first four characters to the end, map A-Z to 10-35, and check mod 97 = 1.
_IBAN_CHECK_SQL = """IF(kind = 'iban', aggregate(
    split(replace(substr(value, 5) || left(value, 4), ' '), ''),
    0, (rest, c) -> (rest * IF(c > '9', 100, 10) + int(conv(c, 36, 10))) % 97) = 1, false)"""


class CandidateGenerator(NamedTuple):
    """A regex for one PII kind. Matches that satisfy ``certain`` are reported regardless of score."""

    kind: str
    pattern: str
    certain: str = "false"
    needs: str = ""  # Prefilter: texts without this substring are skipped.


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
        needs="@",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        certain=_rlike_sql(
            "value || '.'", r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\.){4}$"
        ),
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", certain=_LUHN_CHECK_SQL),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain="length(digits) BETWEEN 9 AND 15",
        needs="+",
    ),
    CandidateGenerator(
        "phone", r"[(0-9](?<![\w+].)[0-9]{1,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,5}\b"
    ),
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.-])[\w.-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}+){1,8}+",
    ),
    CandidateGenerator("ssn", r"[0-9](?<!\w.)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}\b"),
    CandidateGenerator(
        "iban", r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+(?![\w:])",
        needs=":",
    ),
    CandidateGenerator("secret", r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])[\w/+-]{8,}+"),
)

PII_KINDS = tuple(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))

# Keywords that typically precede each kind of value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "password",
        "passwd",
        "secret",
        "key",
        "bearer",
        "passwort",
        "contraseña",
    ),
    "harmless": (
        "order",
        "invoice",
        "isbn",
        "commit",
        "checksum",
        "version",
        "serial",
        "total",
    ),
}

# Binary features for the model. A feature's position here is its bit index in the feature mask.
FEATURE_EXPRESSIONS = {
    **{f"is_{kind}": f"kind = '{kind}'" for kind in PII_KINDS},
    "certain": "certain",
    "sound_account": _IBAN_CHECK_SQL,
    **{
        f"digits_from_{n}": f"length(digits) >= {n}"
        for n in (3, 7, 9, 10, 12, 15, 17, 20)
    },
    **{f"length_from_{n}": f"length(value) >= {n}" for n in (12, 16, 20, 32)},
    "lower_case": _rlike_sql("value", "[a-z]"),
    "upper_case": _rlike_sql("value", "[A-Z]"),
    "hexadecimal": _rlike_sql("value", "^[0-9a-f]++$"),
    "digits_among_letters": _rlike_sql("value", "[0-9][A-Za-z]++[0-9]"),
    "spaced": _rlike_sql("value", " "),
    "dashed": _rlike_sql("value", "-"),
    "dotted": _rlike_sql("value", r"\."),
    "slashed": _rlike_sql("value", "/"),
    "bracketed": _rlike_sql("value", r"^\(.*\)"),
    "key_prefix": _rlike_sql("value", "^(?:AKIA|ghp_|sk[-_]|xox[bp]-)"),
    "long_hex_group": _rlike_sql("value", "[0-9A-Fa-f]{3}:"),
    "assigned": _rlike_sql("before", r"""[=:] ?["']?$"""),
    "number_before": _rlike_sql("before", r"[0-9][ .,:/-]?$"),
    "number_after": _rlike_sql("after", r"^[ .,:/-]?[0-9]"),
    **{
        f"{topic}_cue": _rlike_sql(
            "before", rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})\D*$"
        )
        for topic, keywords in CONTEXT_KEYWORDS.items()
    },
}


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return ``key``, ``kind``, ``start``, ``end``, ``certain`` and ``features`` for each candidate.

    Offsets are in code points, zero-based and end-exclusive. Each generator yields its leftmost
    non-overlapping matches; matches from different generators may overlap.
    """
    extract_sql = ", ".join(
        f"IF(contains(text, {sql_value(generator.needs)}), "
        f"regexp_extract_all(text, {sql_value(generator.pattern)}, 0), array())"
        for generator in CANDIDATE_GENERATORS
    )
    gaps_sql = _generator_case_sql(
        f"split(text, {sql_value(generator.pattern)})"
        for generator in CANDIDATE_GENERATORS
    )
    # A match's offset is the total length of all preceding matches and gaps.
    match_struct_sql = f"""(value, index) -> struct(
        index, value, length(gaps[index]) AS gap,
        right(gaps[index], {CONTEXT_CHARS}) AS before,
        left(gaps[index + 1], {CONTEXT_CHARS}) AS after)"""
    matches = (
        texts.where(_rlike_sql("text", r"[0-9@\[(]"))
        .selectExpr(
            "key", "text", f"posexplode(array({extract_sql})) AS (generator, found)"
        )
        .where("size(found) > 0")
        .selectExpr("key", "generator", "found", f"{gaps_sql} AS gaps")
        .selectExpr(
            "key",
            "generator",
            f"inline(transform(found, {match_struct_sql})) AS (index, value, gap, before, after)",
        )
    )
    bitmask_sql = " + ".join(
        f"IF({predicate}, {1 << bit}L, 0L)"
        for bit, predicate in enumerate(FEATURE_EXPRESSIONS.values())
    )
    with_features = (
        matches.withColumn(
            "kind",
            expr(
                _generator_case_sql(
                    f"'{generator.kind}'" for generator in CANDIDATE_GENERATORS
                )
            ),
        )
        .withColumn("digits", regexp_replace("value", "[^0-9]", ""))
        .withColumn(
            "certain",
            expr(
                _generator_case_sql(
                    generator.certain for generator in CANDIDATE_GENERATORS
                )
            ),
        )
        .withColumns({"length": length("value"), "features": expr(bitmask_sql)})
        .drop("value", "digits", "before", "after")
        .distinct()
    )
    window_spec = Window.partitionBy("key", "generator").orderBy("index")
    with_offsets = with_features.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window_spec)
    )
    return with_offsets.selectExpr(
        "key", "kind", "end - length AS start", "end", "certain", "features"
    )


def _generator_case_sql(values) -> str:
    cases = " ".join(f"WHEN {index} THEN {value}" for index, value in enumerate(values))
    return f"CASE generator {cases} END"
