"""Declared schemas of every input table.

Inputs are always read with these schemas, never inferred: inference costs an
extra pass over the data and silently changes types when a file is odd.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, B = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLACES = _schema(("zip_id", S), ("city", S), ("loc", T.ArrayType(D)),
                 ("pop", L), ("state", S))

STORIES = _schema(("id", L), ("type", S), ("author", S), ("timestamp", TS),
                  ("title", S), ("url", S), ("text", S), ("score", L),
                  ("parent", L), ("dead", B), ("crawled_at", TS))

SURVEY_LINES = _schema(("file_name", S), ("line_no", L), ("line", S))

CATEGORY = _schema(("category_id", L), ("name", S))
LANGUAGE = _schema(("language_id", L), ("name", S))
FILM = _schema(("film_id", L), ("title", S), ("description", S),
               ("release_year", L), ("language_id", L),
               ("rental_duration", L), ("rental_rate", D), ("length", L),
               ("replacement_cost", D), ("rating", S),
               ("special_features", S), ("category_id", L))
ACTOR = _schema(("actor_id", L), ("first_name", S), ("last_name", S))
FILM_ACTOR = _schema(("actor_id", L), ("film_id", L))
INVENTORY = _schema(("inventory_id", L), ("film_id", L), ("store_id", L))
RENTERS = _schema(("customer_id", L), ("store_id", L), ("first_name", S),
                  ("last_name", S), ("email", S), ("address_id", L),
                  ("active", L), ("create_date", S))
STAFF = _schema(("staff_id", L), ("first_name", S), ("last_name", S),
                ("address_id", L), ("email", S), ("store_id", L),
                ("active", L), ("username", S), ("password", S))
RENTAL = _schema(("rental_id", L), ("rental_date", S), ("inventory_id", L),
                 ("customer_id", L), ("return_date", S), ("staff_id", L),
                 ("last_update", S))

TABLES: dict[str, T.StructType] = {
    "places": PLACES,
    "stories": STORIES,
    "survey_lines": SURVEY_LINES,
    "category": CATEGORY,
    "language": LANGUAGE,
    "film": FILM,
    "actor": ACTOR,
    "film_actor": FILM_ACTOR,
    "inventory": INVENTORY,
    "renters": RENTERS,
    "staff": STAFF,
    "rental": RENTAL,
}

# Tables whose size is fixed by the business (a category list, a language
# list, a staff roster) and therefore safe to broadcast at any data volume.
FIXED_SIZE_TABLES = frozenset({"category", "language", "staff"})
