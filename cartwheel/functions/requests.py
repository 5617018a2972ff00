"""Parsing of recommendation request bodies (JSON text) into the person they ask about.

Parsing stays in the JVM.  Only the wanted member is built, as a variant, which tells strings,
nulls and other values apart.  All other members are passed over, so their size, nesting and
repetition don't matter; just a member's name must stay under 50,000 characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reasons a request cannot be used, in the order they are checked.
NULL_BODY = "null_body"
MALFORMED = "malformed"
MISSING_USER_ID = "missing_user_id"
BAD_USER_ID = "bad_user_id"
OK = "ok"

#: Human-readable reply message for each parse failure.
PARSE_MESSAGES = {
    NULL_BODY: "request body is missing",
    MALFORMED: "request body is not a JSON object",
    MISSING_USER_ID: "request has no user_id",
    BAD_USER_ID: "user_id must be a JSON string",
}

_BROKEN = "_broken"
_NO_LIMIT = str(2**31 - 1)
_ANY_SIZE = {"maxNestingDepth": _NO_LIMIT, "maxStringLen": _NO_LIMIT, "maxNumLen": _NO_LIMIT,
             "allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": _BROKEN}


def parse_request(body: Column | str, field: str = "user_id") -> Column:
    """Struct ``(parse_status, user_key)`` for a JSON request body.

    ``user_key`` is the ``field`` member exactly as sent when it is a JSON string,
    otherwise null, and ``parse_status`` says why.
    """
    body = F.col(body) if isinstance(body, str) else body
    # The parser ignores what follows the first value.  Only a body that is one value, and
    # nothing else, stays valid both as the sole element of a list and as a member.
    shape = f"struct<`{field}`: variant>"
    element = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{shape}>", _ANY_SIZE)
    enclosed = F.from_json(F.concat(F.lit('{"r":'), body, F.lit("}")), f"struct<r: {shape}, {_BROKEN}: string>", _ANY_SIZE)
    is_object = (F.size(element) == 1) & enclosed[_BROKEN].isNull() & enclosed["r"].isNotNull()
    member = enclosed["r"][field]
    status = (F.when(body.isNull(), F.lit(NULL_BODY))
              .when(~F.coalesce(is_object, F.lit(False)), F.lit(MALFORMED))
              .when(member.isNull(), F.lit(MISSING_USER_ID))
              .when(F.schema_of_variant(member) != F.lit("STRING"), F.lit(BAD_USER_ID))
              .otherwise(F.lit(OK)))
    key = F.when(status == OK, F.variant_get(member, "$", "string"))
    return F.struct(status.alias("parse_status"), key.alias("user_key"))
