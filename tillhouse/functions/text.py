"""Column expressions for product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    replace,
    translate,
    upper,
)

# Alphabets for letter rotation. The Russian alphabet has 32 letters here because it omits "ё".
LATIN_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
RUSSIAN_ALPHABET = "абвгдежзийклмнопрстуфхцчшщъыьэюя"

DEFAULT_PRODUCT_NAME = "empty"


def rotate_letters(text: Column | str, alphabet: str, shift: int) -> Column:
    """Caesar-shift the letters in ``alphabet`` by ``shift`` positions, backwards if negative.

    The shift wraps around and preserves case. All other characters are unchanged.
    """
    offset = shift % len(alphabet)
    rotated = alphabet[offset:] + alphabet[:offset]
    return translate(text, alphabet + alphabet.upper(), rotated + rotated.upper())


def with_product_labels(products_df: DataFrame) -> DataFrame:
    """Add a display ``label`` such as ``K574-1051049: Tea, green`` and a ``search_name``.

    The label replaces the CSV delimiter (``;``) in the name with a comma, and is null if the
    category, code or name is null. The search name is the lowercase name without double quotes.
    """
    label = concat(
        upper("matcateg"),
        lit("-"),
        col("material").cast("string"),
        lit(": "),
        replace("txt", lit(";"), lit(",")),
    )
    search_name = coalesce(replace(lower("txt"), lit('"')), lit(DEFAULT_PRODUCT_NAME))
    return products_df.withColumns({"label": label, "search_name": search_name})
