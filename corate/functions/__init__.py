"""Column expressions: built-in Spark functions composed for the rating domain."""

from corate.functions.messages import MALFORMED, MESSAGE_SCHEMA, MISSING_FIELD, decoded_fields, message_parts
from corate.functions.scores import SCORE_PATTERN, is_valid_score, score_value
from corate.functions.similarity import (
    MAX_RATING,
    TOP_K,
    neighbors_json,
    ordered_neighbors,
    rating_agreement,
)

__all__ = [
    "MALFORMED",
    "MAX_RATING",
    "MESSAGE_SCHEMA",
    "MISSING_FIELD",
    "SCORE_PATTERN",
    "TOP_K",
    "decoded_fields",
    "message_parts",
    "is_valid_score",
    "neighbors_json",
    "ordered_neighbors",
    "rating_agreement",
    "score_value",
]
