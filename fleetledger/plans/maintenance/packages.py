"""Export and ingest work packages as nested JSON documents for exchange with other systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetledger.operators.frames import stack, summarize
from fleetledger.operators.integrity import require_no_violations
from fleetledger.operators.numbering import with_row_numbers
from fleetledger.operators.skew import lookup_join
from fleetledger.sources import Sources, read_source
from fleetledger.sources.schemas import SOURCE_COLUMNS
from fleetledger.storage.documents import (
    DocumentSchema,
    read_documents,
    write_documents,
)
from fleetledger.storage.tables import replace_table
from fleetledger.storage.workspace import resolve_output_folder, stage_as_parquet

_PACKAGE_KEY = "workpackageid"

PACKAGE_SCHEMA = DocumentSchema(
    fields={
        "document_id": "string",
        _PACKAGE_KEY: "bigint",
        "package_date": "date",
        "package_place": "string",
        "package_documents": "bigint",
    },
    items="orders",
    item_fields={
        name: data_type
        for name, data_type in SOURCE_COLUMNS["work_orders"].items()
        if name != _PACKAGE_KEY
    },
    most_items=20,
)


def build_package_documents(packages: DataFrame, orders: DataFrame) -> DataFrame:
    """Split each package found in either table into the fewest documents needed to hold its orders (at least one).

    Orders with a null package ID are grouped as one extra package. Package rows are deduplicated by ID, keeping the
    first by execution date and then place, both ascending with nulls last.
    """
    chunk_size = PACKAGE_SCHEMA.most_items
    order_fields = list(PACKAGE_SCHEMA.item_fields)
    earliest_row = "min(struct(isnull(executiondate), executiondate, isnull(executionplace), executionplace))"
    header_aggs = {
        "package_date": f"{earliest_row}.executiondate",
        "package_place": f"{earliest_row}.executionplace",
    }
    headers = stage_as_parquet(summarize(packages, [_PACKAGE_KEY], **header_aggs))

    order_chunks = summarize(
        with_row_numbers(orders, _PACKAGE_KEY, order_fields),
        [_PACKAGE_KEY, expr(f"number DIV {chunk_size} + 1 AS part")],
        package_documents=f"(max(total) + {chunk_size - 1}) DIV {chunk_size}",
        orders=f"sort_array(collect_list(struct({', '.join(order_fields)})))",
    )
    order_chunks = lookup_join(
        order_chunks, headers, [_PACKAGE_KEY], "left", count_in=orders
    )
    empty_packages = headers.join(
        orders.select(_PACKAGE_KEY).distinct(), _PACKAGE_KEY, "left_anti"
    )
    documents = stack(
        [
            order_chunks,
            empty_packages.selectExpr("*", "1L AS part", "1L AS package_documents"),
        ]
    )
    document_id = expr(f"coalesce(string({_PACKAGE_KEY}), 'none') || '/' || part")
    return documents.withColumns(
        {"document_id": document_id, "orders": expr("coalesce(orders, array())")}
    ).drop("part")


def ingest_package_documents(
    spark: SparkSession, input_path: str, output: str
) -> DataFrame:
    """Ingest a folder of package documents, returning one row per order and one per document without orders.

    Writes two tables under ``output``: ``ingested_packages`` holds the nested documents, with unknown fields in
    ``extra``, and ``quarantined_documents`` holds each rejected line with the reason. Missing document IDs are
    generated from the source file and a serial number.
    """
    read_result = read_documents(spark, input_path, PACKAGE_SCHEMA)
    replace_table(read_result.rejects, f"{output}/quarantined_documents")
    documents_with_ids = read_result.documents.withColumn(
        "document_id", expr("coalesce(document_id, file || '#' || serial)")
    )
    ingested_packages = replace_table(
        documents_with_ids.drop("serial"), f"{output}/ingested_packages"
    )
    return ingested_packages.selectExpr(
        *PACKAGE_SCHEMA.fields, "inline_outer(orders)"
    ).drop("extra")


def work_package_documents(
    spark: SparkSession, sources: Sources, output: str | None = None
) -> DataFrame:
    """Export all work packages with their orders as JSON documents of at most 20 orders, and read them back.

    Overwrites ``package_documents``. The result is read from the exported files and has one row per work order, with
    its columns unchanged, plus one row per package without orders.
    """
    output_folder = resolve_output_folder(spark, output)
    packages, orders = (
        read_source(spark, sources, name) for name in ("work_packages", "work_orders")
    )
    write_documents(
        build_package_documents(packages, orders),
        f"{output_folder}/package_documents",
        PACKAGE_SCHEMA,
    )
    ingested_orders = ingest_package_documents(
        spark, f"{output_folder}/package_documents", output_folder
    )
    require_no_violations(
        spark.read.parquet(f"{output_folder}/quarantined_documents"),
        "exported documents cannot be read back",
    )
    return ingested_orders
