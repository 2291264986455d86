"""Decode response bodies using their declared character encoding."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.columns import select_once
from tidemill.sources import charset_rules
from tidemill.sources.charset_rules import decode

# Pickle the helper module by value so executors do not need this library installed.
cloudpickle.register_pickle_by_value(charset_rules)

_RESULT_COLUMNS = ("text", "charset", "decided_by", "problem")


def decode_responses(responses: DataFrame, is_html: bool = True) -> DataFrame:
    """Decode each response's `content`, adding `text`, `charset`, `decided_by` and `problem`.

    `decided_by` is the charset's source, in order of precedence: a byte order mark, which is
    stripped ('bom'), `content_type` ('header'), the first meta declaration in HTML ('meta'), or
    the UTF-8 fallback ('default'). Unknown charsets are skipped and invalid bytes become U+FFFD;
    both are reported in `problem`. Null content produces nulls.

    Uses a UDF because Spark's built-in `decode` supports few charsets and fails on invalid bytes.
    """

    @F.arrow_udf(", ".join(f"{name} string" for name in _RESULT_COLUMNS))
    def decode_batch(contents: pa.Array, content_types: pa.Array) -> pa.Array:
        results = (
            (
                decode(content.as_py(), content_type.as_py(), is_html)
                if content.is_valid
                else None
            )
            for content, content_type in zip(contents, content_types)
        )
        result_type = pa.struct(dict.fromkeys(_RESULT_COLUMNS, pa.string()))
        return pa.array(results, result_type, size=len(contents))

    decoded_df = select_once(
        responses, "*", _decoded=decode_batch("content", "content_type")
    )
    return decoded_df.select(*responses.columns, "_decoded.*")
