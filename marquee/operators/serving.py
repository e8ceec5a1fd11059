"""Serving conformance: typed rows, rejects, keyed documents and bulk lines.

The serving mapping (``index_fields``) declares a type per field.  Conforming
is one projection of ``try_cast`` expressions; a row is rejected when a cast
turned a non-null value (or array element) into null, or when its key is null.
Accepted rows sharing a key collapse to one, and each serving row becomes a
sparse JSON document and a bulk action line, all rendered on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.parsers import document_id, iso_date_text

# Spark type of each serving field type.
FIELD_TYPES = {
    "integer": "int",
    "long": "bigint",
    "float": "float",
    "date": "timestamp",
    "keyword": "string",
    "text": "string",
}


def read_mapping(index_fields: DataFrame) -> dict[str, str]:
    """The serving mapping as ``{field_name: field_type}``.

    The mapping is a fixed, schema-sized table (one row per served field), so
    it is read to the driver to build a single projection.
    """
    rows = index_fields.select("field_name", "field_type", "position").collect()
    return {r["field_name"]: r["field_type"] for r in sorted(rows, key=lambda r: r["position"])}


def conform_column(df: DataFrame, name: str, field_type: str) -> Column:
    """One column cast to its serving type; values that do not fit become null."""
    target = FIELD_TYPES[field_type]
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.ArrayType):
        return F.transform(c, lambda x: x.try_cast(target))
    return c.try_cast(target)


def conform_to_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Every mapped column cast to its declared type; other columns pass unchanged."""
    return df.select(*[
        conform_column(df, c, mapping[c]).alias(c) if c in mapping else F.col(c)
        for c in df.columns
    ])


def _lost_value(original: Column, conformed: Column, is_array: bool) -> Column:
    if is_array:
        def present(a):
            return F.size(F.filter(a, lambda x: x.isNotNull()))
        return original.isNotNull() & (present(original) != present(conformed))
    return original.isNotNull() & conformed.isNull()


def with_failed_fields(df: DataFrame, mapping: Mapping[str, str], key: str = "tmdb_id",
                       prefix: str = "_c_") -> DataFrame:
    """Adds conformed columns (``prefix`` + name) and ``failed_fields``.

    ``failed_fields`` is the sorted array of columns whose non-null value or
    element became null when conformed, plus ``key`` when the key is null.
    """
    conformed = {c: conform_column(df, c, mapping[c]) if c in mapping else F.col(c)
                 for c in df.columns}
    staged = df.select("*", *[v.alias(prefix + c) for c, v in conformed.items()])
    checks = [
        F.when(_lost_value(F.col(c), F.col(prefix + c),
                           isinstance(df.schema[c].dataType, T.ArrayType)), F.lit(c))
        for c in df.columns if c in mapping
    ]
    checks.append(F.when(F.col(key).isNull(), F.lit(key)))
    failed = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return staged.withColumn("failed_fields", failed)


def split_accepted_rejected(df: DataFrame, mapping: Mapping[str, str], key: str = "tmdb_id"):
    """``(accepted, rejected, flagged)`` of a conformance pass.

    ``accepted`` holds conformed rows with nothing failed; ``rejected`` holds the
    original columns and ``failed_fields``, so rows can be repaired and loaded again; ``flagged`` is every row with its
    original key and title, ``failed_fields`` and ``accepted``.
    """
    prefix = "_c_"
    staged = with_failed_fields(df, mapping, key, prefix)
    ok = F.size("failed_fields") == 0
    accepted = staged.where(ok).select(*[F.col(prefix + c).alias(c) for c in df.columns])
    rejected = staged.where(~ok).select(*df.columns, "failed_fields")
    flagged = staged.select(key, "title", "failed_fields", ok.alias("accepted"))
    return accepted, rejected, flagged


def collapse_by_key(df: DataFrame, *key: str) -> DataFrame:
    """One row per ``key`` (default: the film id): the greatest row comparing columns left to right.

    A grouped ``max`` of the row struct; partial aggregation collapses a hot
    key before the shuffle.
    """
    return (df.groupBy(*(key or ("tmdb_id",))).agg(F.max(F.struct(*df.columns)).alias("_row"))
            .select("_row.*"))


def sparse_documents(serving: DataFrame, key: str = "tmdb_id") -> DataFrame:
    """``(key, document)``: each row as JSON without its null members.

    Timestamps are rendered as UTC ``yyyy-MM-ddTHH:mm:ss`` text; zeros, empty
    text and empty arrays stay, and array elements that are null stay null.
    """
    fields = []
    for f in serving.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            fields.append(iso_date_text(f.name).alias(f.name))
        else:
            fields.append(F.col(f.name))
    doc = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return serving.select(key, doc.alias("document"))


def bulk_lines(documents: DataFrame, index_name: str, key: str = "tmdb_id") -> DataFrame:
    """``(key, action, document)``: the bulk action naming index and id, and the document."""
    return documents.select(key, bulk_action("index", index_name, key).alias("action"), "document")


def bulk_action(kind: str, index_name: str, key: str = "tmdb_id") -> Column:
    """One action line of a bulk request."""
    return F.to_json(F.struct(F.struct(F.lit(index_name).alias("_index"), document_id(key).alias("_id")).alias(kind)))


def write_bulk_lines(bulk: DataFrame, path: str, max_records_per_file: int = 50_000) -> None:
    """Newline-delimited action and document lines, in files of bounded size.

    Each record is one action line followed by its document line, so a file
    never splits a pair.  An action without a document, such as a deletion, stands alone.
    """
    (bulk.select(F.concat_ws("\n", "action", "document").alias("value"))
     .write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file).text(path))


def table_changes(old: DataFrame, new: DataFrame, key: str = "tmdb_id") -> DataFrame:
    """The actions that turn ``old`` into ``new``, two tables of equal columns with one row per ``key``.

    ``action`` is ``index`` where a row is new or any value differs, null being equal to null, and
    ``delete`` where the key is gone; the other columns are then null.  Equal rows give nothing.
    """
    others = [c for c in new.columns if c != key]
    whole = lambda df, name: df.select(key, F.struct(*others).alias(name))
    both = whole(old, "old").join(whole(new, "new"), key, "full")
    action = F.when(F.col("new").isNull(), F.lit("delete")).otherwise(F.lit("index"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        key, action.alias("action"), *[F.col("new").getField(c).alias(c) for c in others])


def apply_changes(old: DataFrame, changes: DataFrame, key: str = "tmdb_id") -> DataFrame:
    """``old`` after its ``changes``.  Applying them again changes nothing."""
    return (old.join(changes.select(key), key, "left_anti").select(*old.columns)
            .unionByName(changes.where(F.col("action") == "index").select(*old.columns)))


def change_lines(changes: DataFrame, index_name: str, key: str = "tmdb_id") -> DataFrame:
    """Bulk lines of ``changes``: index actions with their documents, delete actions alone."""
    indexed = sparse_documents(changes.where(F.col("action") == "index").drop("action"), key)
    gone = changes.where(F.col("action") == "delete").select(
        key, bulk_action("delete", index_name, key).alias("action"), F.lit(None).cast("string").alias("document"))
    return bulk_lines(indexed, index_name, key).unionByName(gone)


def load_report(flagged: DataFrame, stored: DataFrame) -> DataFrame:
    """One row: rows read, converted, accepted, rejected and stored, and the balance."""
    split = flagged.agg(F.count(F.lit(1)).alias("rows_read"),
                        F.count_if(F.col("accepted")).alias("rows_accepted"),
                        F.count_if(~F.col("accepted")).alias("rows_rejected"))
    kept = stored.agg(F.count(F.lit(1)).alias("rows_stored"))
    # Both sides are single-row aggregates; the constant key pairs them.
    one = F.lit(1).alias("_one")
    return split.select("*", one).join(kept.select("*", one), "_one").select(
        "rows_read", F.col("rows_read").alias("rows_converted"), "rows_accepted",
        "rows_rejected", "rows_stored",
        (F.col("rows_accepted") - F.col("rows_stored")).alias("duplicates_collapsed"),
        (F.col("rows_read") == F.col("rows_accepted") + F.col("rows_rejected")).alias("balanced"),
    )
