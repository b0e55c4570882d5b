"""Rating message decoding.

A rating message is one strict JSON object ``{"id": user, "cid": item,
"score": score text}``.  Field names are case-sensitive and extra fields are
ignored.  A field that holds a JSON number becomes its text, and an object
or array becomes its compact JSON text, so every field is a string.

``from_json`` stops reading after the first complete value, so trailing text
would go unnoticed.  Wrapping the message as ``[msg]`` turns trailing text
into a parse error unless it starts with ``]``; in that case the message must
also parse when wrapped as ``{"m": msg}``, where a ``]`` is an error.  Only
messages that contain ``]`` need the second parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_FIELDS = ("id", "cid", "score")

MESSAGE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in MESSAGE_FIELDS])

# Strict JSON: no single quotes, no NaN/Infinity literals (the other lenient
# Jackson features are off by default).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_parts(value: Column | str) -> list[Column]:
    """The parsed forms of a message text, as the columns ``_list`` and ``_closed``.

    ``_list`` is the message parsed as ``[msg]``; ``_closed`` tells, for
    messages containing ``]``, whether ``{"m": msg}`` parses too.
    """
    v = _col(value)
    as_list = F.from_json(
        F.concat(F.lit("["), v, F.lit("]")), T.ArrayType(MESSAGE_SCHEMA), STRICT_JSON
    )
    wrapped = F.from_json(
        F.concat(F.lit('{"m":'), v, F.lit("}")),
        T.StructType([T.StructField("m", T.StringType())]),
        STRICT_JSON,
    )
    closed = F.when(v.contains("]"), wrapped.getField("m").isNotNull()).otherwise(F.lit(True))
    return [as_list.alias("_list"), closed.alias("_closed")]


def decoded_fields(parts_list: str = "_list", parts_closed: str = "_closed") -> Column:
    """A struct ``(user_id, item_id, score_text, reason)`` from the columns of :func:`message_parts`.

    ``reason`` is null for a valid message, ``'malformed'`` when the text is
    not exactly one JSON object (null and blank text included) and
    ``'missing_field'`` when ``id``, ``cid`` or ``score`` is missing or null.
    """
    as_list = F.col(parts_list)
    obj = F.get(as_list, 0)
    is_object = as_list.isNotNull() & (F.size(as_list) == 1) & obj.isNotNull() & F.col(parts_closed)
    complete = obj["id"].isNotNull() & obj["cid"].isNotNull() & obj["score"].isNotNull()
    reason = (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit(MALFORMED))
        .when(~complete, F.lit(MISSING_FIELD))
    )
    return F.struct(
        obj["id"].alias("user_id"),
        obj["cid"].alias("item_id"),
        obj["score"].alias("score_text"),
        reason.alias("reason"),
    )
