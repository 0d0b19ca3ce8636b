"""Extract records from landed service responses.

A pages table has one row per response, with ``endpoint``, ``http_status`` and ``body``. Landed pages
also have a ``page_id``, shared by exact duplicates, and the ``run_id`` of their extraction. A page is
*valid* if its status is 200 and its entire body is well-formed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.functions.documents import (
    EMPTY_STRUCT_ARRAY_TYPE,
    JsonFormat,
    XmlFormat,
    items,
)
from ferrybook.functions.evaluation import prevent_pushdown
from ferrybook.operators.joins import (
    attach,
    broadcast_if_small,
    exclude_keys,
    keep_keys,
    is_estimated_broadcastable,
)
from ferrybook.operators.latest import last_row_per_key
from ferrybook.session import materialize

RECORD_ORDER_COLUMNS = ("run_id", "page_id", "record_no")
REJECT_KEY = ("page_id", "record_no")


class ValidationResult(NamedTuple):
    """Valid records, and rejects with their reason and raw text. A rejected page has ``record_no`` 0."""

    records: DataFrame
    rejects: DataFrame


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Drop duplicate pages. Duplicates are detected from ids alone, so only their bodies are shuffled.

    Small inputs are shuffled in full instead, which saves a job and spreads parsing across all cores. In both cases,
    pages without an id are duplicates only if every column matches.
    """
    if is_estimated_broadcastable(pages):
        return _drop_duplicate_pages(pages)
    duplicate_ids, id_count = broadcast_if_small(
        pages.groupBy("page_id").count().where("count > 1").drop("count")
    )
    if not id_count:
        return pages
    deduplicated = _drop_duplicate_pages(
        keep_keys(pages, duplicate_ids, ["page_id"], match_null=True)
    )
    return exclude_keys(pages, duplicate_ids, ["page_id"], match_null=True).union(
        deduplicated
    )


def _drop_duplicate_pages(pages: DataFrame) -> DataFrame:
    with_content_key = pages.withColumn(
        "_content", F.when(F.isnull("page_id"), F.struct("*"))
    )
    return with_content_key.dropDuplicates(["endpoint", "page_id", "_content"]).drop(
        "_content"
    )


def last_copy(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently read record for each non-null key."""
    return last_row_per_key(records, keys, RECORD_ORDER_COLUMNS).dropna(
        subset=list(keys)
    )


@dataclass(frozen=True)
class Endpoint:
    """A response type and the dotted path to its record array. An empty path means the body is the array."""

    name: str
    records_path: str = ""
    format: JsonFormat | XmlFormat = JsonFormat()

    def value(self, path: str = "", type_name: str = "variant") -> Column:
        """Return the value at ``path`` in a page's body, or null if the page is invalid."""
        return F.when(
            F.col("http_status") == 200,
            self.format.read(F.col("body"), path, type_name),
        )

    def own(self, pages: DataFrame) -> DataFrame:
        return pages.where(F.col("endpoint") == self.name)

    def documents(self, pages: DataFrame) -> DataFrame:
        """Return this endpoint's pages with a parsed ``document`` column, which is null for invalid pages."""
        return self.own(pages).withColumn("document", prevent_pushdown(self.value()))

    def latest_documents(self, pages: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``document`` of the latest valid page, by run id and page id, for each non-null key."""
        valid_pages = self.documents(pages).dropna(subset=[*keys, "document"])
        return last_row_per_key(
            valid_pages.select(*keys, "run_id", "page_id", "document"),
            keys,
            ["run_id", "page_id"],
        )

    def record_count(self) -> Column:
        """Return the number of records on a page, or 0 if the page is invalid."""
        return F.greatest(
            F.array_size(self.value(self.records_path, EMPTY_STRUCT_ARRAY_TYPE)),
            F.lit(0),
        )

    def records(self, pages: DataFrame, with_text: bool = False) -> DataFrame:
        """Explode valid pages into one row per record, with the page columns, a 1-based ``record_no`` and ``record``.

        Pages that already have a ``document`` aren't parsed again. Variants don't preserve field order;
        ``with_text`` adds ``record_text``, which does.
        """
        if "document" in pages.columns:
            record_array = items("document", self.records_path)
        else:
            record_array = self.value(self.records_path, "array<variant>")
        return self._unnest(self.own(pages), record_array, with_text, outer=False)

    def screen(
        self,
        pages: DataFrame,
        extract_columns: Callable[[DataFrame], DataFrame],
        reject_reason: Column | None = None,
        with_text: bool = False,
        wanted: DataFrame | None = None,
    ) -> ValidationResult:
        """Deduplicate landed pages and split them into valid records and rejects, parsing and materializing once.

        ``extract_columns`` adds the output columns to rows shaped like those from ``records``. ``reject_reason``
        gives the reason to reject an individual record, or null to keep it. ``wanted`` holds the distinct values of
        the page columns to filter on; pages that don't match contribute only rejects.
        """
        pages = deduplicate_pages(self.own(pages))
        if wanted is not None:
            pages = attach(
                pages, wanted.withColumn("_wanted", F.lit(True)), wanted.columns
            )
        parsed = self.documents(pages).withColumn("_reason", self._page_fault())
        parsed = parsed.withColumn(
            "_raw_text", F.expr("IF(_reason IS NULL, NULL, body)")
        )
        exploded = self._unnest(
            parsed, items("document", self.records_path), with_text, outer=True
        )
        exploded = exploded.where("record_no IS NOT NULL OR _reason IS NOT NULL")
        if reject_reason is not None:
            raw_text = F.col("record_text") if with_text else F.to_json("record")
            is_rejected_record = F.expr("record_no IS NOT NULL AND _reason IS NOT NULL")
            exploded = exploded.withColumn(
                "_reason", F.coalesce("_reason", reject_reason)
            )
            exploded = exploded.withColumn(
                "_raw_text",
                F.when(is_rejected_record, raw_text).otherwise(F.col("_raw_text")),
            )
        if wanted is not None:
            exploded = exploded.where("_wanted OR _reason IS NOT NULL").drop("_wanted")
        materialized = materialize(
            extract_columns(exploded).drop("record", "record_text")
        )
        rejects = materialized.where("_reason IS NOT NULL").selectExpr(
            "page_id",
            "coalesce(record_no, 0) AS record_no",
            "run_id",
            "endpoint",
            "_reason AS reason",
            "_raw_text AS raw_text",
        )
        return ValidationResult(
            materialized.where("_reason IS NULL").drop("_reason", "_raw_text"), rejects
        )

    def _page_fault(self) -> Column:
        reason = F.when(F.col("http_status") != 200, "http_error").when(
            F.isnull("document"), "unreadable_body"
        )
        return (
            reason
            if self.records_path
            else reason.when(~F.col("body").rlike(r"^\s*\["), "not_a_list")
        )

    def _unnest(
        self, pages: DataFrame, record_array: Column, with_text: bool, outer: bool
    ) -> DataFrame:
        explode = F.posexplode_outer if outer else F.posexplode
        if with_text:
            pairs = F.arrays_zip(
                record_array.alias("record"), self._record_texts().alias("record_text")
            )
            exploded = pages.select(
                "*", explode(pairs).alias("record_no", "_pair")
            ).select("*", "_pair.*")
        else:
            exploded = pages.select(
                "*", explode(record_array).alias("record_no", "record")
            )
        return exploded.withColumn("record_no", F.col("record_no") + 1).drop(
            "_pair", "body", "document"
        )

    def _record_texts(self) -> Column:
        path_segments = [segment for segment in self.records_path.split(".") if segment]
        schema = "array<string>"
        for segment in reversed(path_segments):
            schema = f"struct<`{segment}`: {schema}>"
        raw_records = F.from_json("body", schema)
        for segment in path_segments:
            raw_records = raw_records[segment]
        return raw_records


def filter_pages_by_endpoint(
    pages: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    return pages.where(
        F.col("endpoint").isin([endpoint.name for endpoint in endpoints])
    )


def extract_endpoint_records(
    pages: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Extract each ``record`` with its page columns for multiple endpoints in a single scan."""
    record_arrays = {
        endpoint: endpoint.value(endpoint.records_path, "array<variant>")
        for endpoint in endpoints
    }
    return (
        filter_pages_by_endpoint(pages, endpoints)
        .withColumn("record", F.explode(lookup_by_endpoint(record_arrays)))
        .drop("body")
    )


def lookup_by_endpoint(values: Mapping[Endpoint, Column]) -> Column:
    """Return the value mapped to each row's endpoint, or null for unmapped endpoints."""
    return F.coalesce(
        *[
            F.when(F.col("endpoint") == endpoint.name, value)
            for endpoint, value in values.items()
        ]
    )
