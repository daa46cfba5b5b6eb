"""Read documents using schema inference, for exploring the contents of an archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from snapfold.functions.json_text import STRICT_JSON, split_json_documents
from snapfold.session import temporary_sql_conf
from snapfold.sources.documents import DocumentSchema, get_json_names

# JSON field names may differ only by case.
_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


def read_inferred(records: DataFrame, examples: DataFrame | None = None) -> DataFrame:
    """Read the documents in all well-formed bodies, inferring the schema from all of them.

    Inference takes an extra pass, and fields with mixed types become strings. If ``examples`` is
    given, the schema is inferred from it alone, so it must cover every document structure.
    """
    spark = records.sparkSession
    reader = (
        spark.read
        if examples is None
        else spark.read.schema(read_inferred(examples).schema)
    )
    json_df = records.select(explode(split_json_documents("body")))
    # Only the JVM reader accepts a Dataset[String]; PySpark's would copy it through Python workers.
    json_dataset = getattr(json_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    with temporary_sql_conf(spark, _CASE_SENSITIVE_CONF):
        return DataFrame(
            reader.options(**STRICT_JSON)._jreader.json(json_dataset), spark
        )


def select_fields_as_strings(
    documents: DataFrame, schema: DocumentSchema, field_names: Sequence[str]
) -> DataFrame:
    """Select the given schema fields from ``read_inferred`` output as strings; null if missing."""
    available_columns = {
        name: col(json_name)
        for name, json_name in get_json_names(schema.fields).items()
        if json_name in documents.columns
    }
    with temporary_sql_conf(documents.sparkSession, _CASE_SENSITIVE_CONF):
        return documents.select(
            *[
                available_columns.get(name, lit(None)).cast("string").alias(name)
                for name in field_names
            ]
        )
