"""Parse bars from JSON messages.

``from_json`` with a schema would accept the number 7 as a symbol and miss duplicate keys, so payloads
are parsed as variants, which preserve their JSON types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import iso_date
from candlemill.functions.numbers import finite
from candlemill.schema import BAR_FIELDS, SOURCE_COLUMN_MAP


def _with_parsed_payload(messages_df: DataFrame) -> DataFrame:
    """Add the payload as a variant: null for non-objects, malformed JSON, duplicate keys or trailing content.

    Spark's parser stops after the first value. To detect trailing content, the payload is wrapped in an array with
    its own digest, which it cannot contain: the digest is the second element only if nothing trails the first.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(',"'), "digest", F.lit('"]'))
    )
    is_single_value = F.try_variant_get("wrapped", "$[1]", "string") == F.col("digest")
    is_object = F.col("payload").rlike(r"\A\s*\{")
    return (
        messages_df.withColumn("digest", F.md5("payload"))
        .withColumn("wrapped", wrapped)
        .withColumn(
            "document",
            F.when(
                is_single_value & is_object,
                F.try_variant_get("wrapped", "$[0]", "variant"),
            ),
        )
    )


def _json_text(key: str) -> Column:
    """Serialize a field of ``document`` as JSON, so that strings can be identified by their quotes."""
    return F.to_json(F.try_variant_get("document", f"$.{key}", "variant"))


def _get_string_field(key: str) -> Column:
    return F.when(
        _json_text(key).startswith('"'),
        F.try_variant_get("document", f"$.{key}", "string"),
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse each ``payload``, adding a ``status`` and, for ``ok`` rows, the symbol, date and bar fields."""
    numeric_values = {
        name: _json_text(key).try_cast("double")
        for key, name in SOURCE_COLUMN_MAP.items()
        if name in BAR_FIELDS
    }
    parsed_df = _with_parsed_payload(messages_df).withColumns(
        {
            "symbol": _get_string_field("symbol"),
            "date": _get_string_field("date"),
            **numeric_values,
        }
    )
    status = (
        F.when(F.col("document").isNull(), "bad_json")
        .when(F.col("symbol").isNull() | (F.col("symbol") == ""), "bad_symbol")
        .when(F.col("date").isNull(), "bad_date")
        .otherwise("ok")
    )
    validated_df = parsed_df.withColumn("date", iso_date(F.col("date"))).withColumn(
        "status", status
    )
    values = {
        "symbol": F.col("symbol"),
        "date": F.col("date"),
        **{name: finite(name) for name in numeric_values},
    }
    return validated_df.select(
        *messages_df.columns,
        "status",
        *(
            F.when(F.col("status") == "ok", value).alias(name)
            for name, value in values.items()
        ),
    )
