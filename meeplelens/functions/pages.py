"""Checks and parsing of landed catalog page bodies.

A body is well formed when it is exactly one JSON value, that value is an
object and its ``games`` field is an array (possibly empty).  Spark's JSON
readers stop after the first value and ignore what follows, so the body is
wrapped in brackets first: trailing text then breaks the parse, and a second
value shows up as a second array element.

The first check parses strictly and rejects objects that repeat a key.  Bodies
it can't parse get a second one that accepts them, so a page whose service wrote
a key twice keeps its games; of repeated keys, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MECHANIC_REFS = T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))

# Fields of one game element that the jobs read, typed as the catalog fixes them.
GAME_ELEMENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("rank", T.LongType()),
        T.StructField("min_players", T.LongType()),
        T.StructField("max_players", T.LongType()),
        T.StructField("min_playtime", T.LongType()),
        T.StructField("max_playtime", T.LongType()),
        T.StructField("price", T.StringType()),
        T.StructField("year_published", T.LongType()),
        T.StructField("average_user_rating", T.DoubleType()),
        T.StructField("mechanics", MECHANIC_REFS),
    ]
)

PAGE_DOCUMENT = T.StructType([T.StructField("games", T.ArrayType(GAME_ELEMENT))])

END = "~end~"

PLAIN_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

REASONS = ("null_body", "not_json", "no_games", "games_not_array")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _wrapped(body: Column) -> Column:
    """The body and an end mark as two elements of one array, which text after the body would part."""
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END}"]')))


def _reason_if_keys_repeat(body: Column) -> Column:
    """The check of a body that the strict parse rejects: complete otherwise, with a games array?"""
    values = F.from_json(F.concat(F.lit("["), body, F.lit(f',"{END}"]')), "array<string>", PLAIN_JSON)
    document = F.get(values, 0)
    return (
        F.when(~((F.size(values) == 2) & F.get(values, 1).eqNullSafe(F.lit(END))) | values.isNull(), F.lit("not_json"))
        .when(F.from_json(document, "games string", PLAIN_JSON)["games"].isNull(), F.lit("no_games"))
        .when(listed_games(document).isNull(), F.lit("games_not_array"))
    )


def listed_games(body="body") -> Column:
    """The elements of the games array as JSON text, null if there is no such array."""
    return F.from_json(_col(body), "games array<string>", PLAIN_JSON)["games"]


def _reason(body: Column, wrapped: Column) -> Column:
    ends = F.try_variant_get(wrapped, "$[1]", "string").eqNullSafe(F.lit(END)) & F.try_variant_get(
        wrapped, "$[2]", "variant").isNull()
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    games = F.try_variant_get(wrapped, "$[0].games", "variant")
    games_array = F.try_variant_get(wrapped, "$[0].games", "array<variant>")
    return (
        F.when(body.isNull(), F.lit("null_body"))
        .when(wrapped.isNull(), _reason_if_keys_repeat(body))
        .when(first.isNull() | ~ends, F.lit("not_json"))
        .when(games.isNull() | F.is_variant_null(games), F.lit("no_games"))
        .when(games_array.isNull(), F.lit("games_not_array"))
    )


def body_reason(body="body") -> Column:
    """Why a body cannot yield games, or null when it is well formed.

    'null_body', 'not_json' (not exactly one complete JSON value), 'no_games'
    (not an object, no games field, or games is null) or 'games_not_array'.
    """
    body = _col(body)
    return _reason(body, _wrapped(body))


def with_body_reason(pages: DataFrame, body: str = "body", out: str = "reason",
                     games_count: str | None = None) -> DataFrame:
    """Add the body check as a column; the parse runs once per row.

    With ``games_count`` set, also add the length of the games array (null
    for bodies that are not well formed).
    """
    wrapped = "_wrapped_doc"
    parsed = pages.withColumn(wrapped, _wrapped(F.col(body)))
    reason = _reason(F.col(body), F.col(wrapped))
    games_array = F.try_variant_get(F.col(wrapped), "$[0].games", "array<variant>")
    parsed = parsed.withColumn(out, reason)
    if games_count:
        parsed = parsed.withColumn(games_count, F.when(
            F.col(out).isNull(), F.coalesce(F.size(games_array), F.size(listed_games(body)))))
    return parsed.drop(wrapped)


def page_document(body="body") -> Column:
    """The body parsed with the explicit page schema (no inference).

    Prices written as numbers are quoted first, so that they keep their text.
    """
    quoted = F.regexp_replace(_col(body), r'(?<!\\)("price"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    return F.from_json(quoted, PAGE_DOCUMENT)


def mechanic_ids(mechanics="mechanics") -> Column:
    """The id of each mechanics element in order; null elements give null ids."""
    return F.transform(_col(mechanics), lambda m: m.getField("id"))
