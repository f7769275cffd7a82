"""Independent DuckDB SQL implementations of the text queries and shared expressions, for tests."""


def parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return f"(CASE WHEN {is_integer} THEN try_cast(trim({expr}) AS {data_type}) END)"


def percentage_sql(part: str, total: str) -> str:
    part = f"({part})::HUGEINT"
    total = f"({total})::HUGEINT"
    tenths = f"(2000 * abs({part}) + abs({total})) // nullif(2 * abs({total}), 0)"
    return f"((sign({part}) * sign({total}) * ({tenths}))::DECIMAL(30,0) * 0.1)::DECIMAL(25,1)"


def period_sql(date_expr: str) -> str:
    return f"strftime({date_expr}, '%Y%m')"


def partition_id_sql(date_expr: str) -> str:
    return f"(CASE WHEN year({date_expr}) = 2021 THEN {period_sql(date_expr)} ELSE 'default' END)"


def _rotate_sql(first_letter: str, n_letters: int, shift: int) -> str:
    cases = " ".join(
        f"WHEN unicode(c) - {base} BETWEEN 0 AND {n_letters - 1} "
        f"THEN chr({base} + (unicode(c) - {base} + {shift % n_letters}) % {n_letters})"
        for base in (ord(first_letter), ord(first_letter.upper()))
    )
    rotated_chars = (
        f"[CASE {cases} ELSE c END FOR c IN regexp_extract_all(txt, '(?s).')]"
    )
    return f"CASE WHEN txt = '' THEN '' ELSE array_to_string({rotated_chars}, '') END"


TEXT_ROTATE = f"""
SELECT material, txt,
       {_rotate_sql("а", 32, 1)} AS ru_forward, {_rotate_sql("а", 32, -1)} AS ru_back,
       {_rotate_sql("a", 26, 29)} AS en_forward, {_rotate_sql("a", 26, -29)} AS en_back
FROM products
"""

PRODUCT_LABELS = """
SELECT material, txt,
       upper(matcateg) || '-' || material || ': ' || replace(txt, ';', ',') AS label,
       coalesce(replace(lower(txt), '"', ''), 'empty') AS search_name
FROM products
"""
