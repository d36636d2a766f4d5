"""Extract the date token from the JSON arguments of an LLM tool call."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.conventions import TOOL_ARGUMENT
from tieout.functions.text import bind_value

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_date_argument(arguments: Column) -> Column:
    """Return the top-level date argument as untrimmed text, if it is a string or number in a valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect such content, the arguments
    are parsed as the first element of an array and accepted only if a sentinel is the sole remaining element. The
    sentinel is the hash of the arguments, so they can't contain it.
    """
    sentinel = F.xxhash64(arguments).cast("string")
    wrapped_json = F.concat(
        F.lit("["), arguments, F.lit(f',{{"{TOOL_ARGUMENT}":"'), sentinel, F.lit('"}]')
    )
    parsed = F.from_json(
        wrapped_json, f"array<struct<{TOOL_ARGUMENT}: string>>", _STRICT_JSON_OPTIONS
    )[TOOL_ARGUMENT]

    def extract_token(values: Column) -> Column:
        # Booleans, arrays and objects also parse as strings. Only values that resemble one are reparsed for their type.
        token = F.get(values, 0)
        variant = F.from_json(
            arguments, f"{TOOL_ARGUMENT} variant", _STRICT_JSON_OPTIONS
        )[TOOL_ARGUMENT]
        is_string_or_number = ~token.rlike(r"^(true|false|\[|\{)") | (
            F.schema_of_variant(variant) == "STRING"
        )
        return F.when(
            (F.array_size(values) == 2)
            & (F.get(values, 1) == sentinel)
            & is_string_or_number,
            token,
        )

    return bind_value(parsed, extract_token)
